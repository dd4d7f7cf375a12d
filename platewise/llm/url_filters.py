"""Allow and block rules for web pages that also hold for a page's aliases.

A page names its aliases itself, by a canonical link or a redirect.  Connected
components over these edges are the addresses of one document; a block of one
of them holds for all, except for those that a rule allows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.components import connected_components

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``place`` is a host and the start of a path, like ``example.com/en/``; the
    rule holds for the host and all its subdomains."""

    verdict: str
    place: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, start = self.place.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)


def host_of(url: Column) -> Column:
    """What follows the first ``://``, A-Z as a-z; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _place(url: Column) -> Column:
    """Host and path; a host alone has the path ``/``."""
    path = path_of(url)
    return F.concat(host_of(url), F.when(path == "", "/").otherwise(path))


def _address(url: Column) -> Column:
    """A url without scheme and fragment: what equal pages are fetched by."""
    return F.concat(_place(url), F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1))


def _rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of verdict and place, or null."""
    found = F.lit(None).cast("struct<verdict string, place string>")
    for rule in sorted(rules, key=lambda r: (len(r.place), r.verdict)):
        value = F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.place).alias("place"))
        found = F.when(rule.fits(host, path), value).otherwise(found)
    return found


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(a, b): addresses that a page declares equal to its own, by a canonical
    link or an immediate or delayed refresh."""
    tags = F.regexp_extract_all(F.col(html), F.lit(r"(?i)(<(?:link|meta)\b[^>]*>)"), F.lit(1))
    tags = F.filter(tags, lambda x: x.rlike(r"(?i)rel\s*=\s*[\"']?canonical\b|http-equiv\s*=\s*[\"']?refresh\b"))
    quoted = r"(?i)(?:\bhref\s*=|;\s*url\s*=)\s*[\"']?([^\"'>\s]+)"
    own, target = F.col("own"), F.col("target")
    directory = F.regexp_replace(_place(own), r"[^/]*$", "")
    whole = (
        F.when(target.contains("://"), _address(target))
        .when(target.startswith("//"), _address(F.concat(F.lit("http:"), target)))
        .when(target.startswith("/"), F.concat(host_of(own), F.regexp_replace(target, "#.*$", "")))
        .when(target.startswith("?"), F.concat(_place(own), F.regexp_replace(target, "#.*$", "")))
        .otherwise(F.concat(directory, F.regexp_replace(target, "#.*$", "")))
    )
    return (
        pages.where(F.col(url).contains("://"))
        .select(F.col(url).alias("own"), F.explode(tags).alias("tag"))
        .select("own", F.regexp_extract("tag", quoted, 1).alias("target"))
        .where("target != ''")
        .select(_address(own).alias("a"), whole.alias("b"))
    )


def filter_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    default: str = "allow",
) -> DataFrame:
    """(key, host, path, rule, verdict) of every page.

    The longest fitting rule decides, a block before an allow of equal length;
    ``rule`` is its place.  Without one, a page is blocked if a rule blocks an
    alias of it, else ``default`` holds.  A null url or one without ``://`` has
    an empty host and path and no alias.  Repeated rows are judged alike.
    """
    links = alias_links(pages, url, html)
    groups = connected_components(links)
    address = F.concat(F.lit("x://"), F.col("node"))
    blocked = (
        groups.withColumn("rule", _rule(rules, host_of(address), path_of(address)))
        .groupBy("component")
        .agg(F.max(F.col("rule.verdict") == "block").alias("blocked"))
        .where("blocked")
    )
    aliases = groups.join(blocked, "component").select("node", "blocked")
    # Pages without an address must not all meet at one place of the join.
    node = F.when(F.col(url).contains("://"), _address(F.col(url))).otherwise(F.concat(F.lit(" "), F.col(key).cast("string")))
    judged = pages.select(
        F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), node.alias("node")
    ).withColumn("found", _rule(rules, F.col("host"), F.col("path")))
    return judged.join(aliases, "node", "left").select(
        key,
        "host",
        "path",
        F.col("found.place").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("blocked"), F.lit("block")), F.lit(default)).alias("verdict"),
    )
