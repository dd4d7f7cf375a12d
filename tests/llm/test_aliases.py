"""Which addresses of a page are one, and which only look alike."""

from __future__ import annotations

import random

import pytest

from platewise.llm.url_filters import Rule, filter_pages

RULES = (Rule("block", "bad.net/"), Rule("block", "other.org/"), Rule("allow", "kept.com/"))


def linked(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


@pytest.mark.parametrize(
    ("url", "target", "verdict"),
    [
        ("http://good.org", "index.html", "allow"),  # other.org has an index.html too
        ("http://alias.org/x", "http://bad.net", "block"),
        ("http://alias.org/x", "https://BAD.net/#top", "block"),
        ("http://kept.com/", "http://bad.net/", "allow"),
        ("http://good.org/a/b", "?page=2", "allow"),
        ("no address", "http://bad.net/", "allow"),
        (None, "http://bad.net/", "allow"),
    ],
)
def test_blocks_reach_aliases_alone(spark, url, target, verdict):
    pages = [(1, url, linked(target)), (2, "http://other.org", linked("index.html")), (3, "http://bad.net", None), (4, "http://bad.net/", "")]
    found = filter_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()
    found_verdicts = {r.page_id: r.verdict for r in found}
    assert (found_verdicts[1], found_verdicts[4]) == (verdict, "block")
    assert {r.page_id: r.path for r in found if r.page_id > 2} == {3: "", 4: "/"}


def test_verdicts_equal_a_plain_search(spark):
    rnd = random.Random(4)
    hosts = ["a.net", "www.a.net", "b.org", "c.b.org", "xb.org", "d.com", "e.com"]
    paths = ["", "/", "/en/", "/en/x", "/es/y", "/z"]
    rules = [Rule("block", "a.net/es/"), Rule("allow", "b.org/"), Rule("block", "b.org/en/"), Rule("allow", "c.b.org/en/"), Rule("block", "e.com/z")]

    def address(host, path):
        return host, path or "/"

    pages, places, links = [], {}, {}
    for i in range(120):
        host, path = rnd.choice(hosts) + rnd.choice(["", ":8", ":9"]), rnd.choice(paths)
        html = None
        if rnd.random() < 0.3:
            other, its_path = rnd.choice([host, *hosts]), rnd.choice(paths[1:])
            html = linked(its_path if other == host else f"https://{other.upper()}{its_path}")
            a, b = address(host, path), address(other, its_path)
            links.setdefault(a, set()).add(b)
            links.setdefault(b, set()).add(a)
        pages.append((i, f"http://{host}{path}", html))
        places[i] = host, path

    def decided(host, path):
        fits = []
        for rule in rules:
            name, start = rule.place.split("/", 1)
            if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
                fits.append((len(rule.place), rule.place, rule.verdict))
        return max(fits)[1:] if fits else None

    expected = {}
    for i, (host, path) in places.items():
        reached, ahead = set(), [address(host, path)]
        while ahead:
            place = ahead.pop()
            if place not in reached:
                reached.add(place)
                ahead += links.get(place, ())
        met = any((decided(*x) or ("", ""))[1] == "block" for x in reached - {address(host, path)})
        expected[i] = decided(host, path) or (None, "block" if met else "allow")
    found = filter_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in found} == expected
    assert {(rule is None, verdict) for rule, verdict in expected.values()} == {(a, b) for a in (True, False) for b in ("allow", "block")}
