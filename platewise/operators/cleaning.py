"""One row per review, one spelling per cuisine, one document per restaurant."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Unicode's white space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
REVIEW = ("restaurant_id", "name", "borough", "cuisine", "date", "evaluation", "points")


@F.pandas_udf(StringType())
def spelling_key(text: pd.Series) -> pd.Series:
    """What all spellings of a word share: composed, in lower case, without white space around it."""
    return text.map(lambda x: None if x is None else unicodedata.normalize("NFC", x).lower().strip(WHITE_SPACE))


def cuisine_spellings(reviews: DataFrame) -> DataFrame:
    """Each spelling of a cuisine beside the cuisine's most frequent one (``usual``); of
    equally frequent ones the first.  Only distinct spellings reach Python."""
    spellings = reviews.where(F.col("cuisine").isNotNull()).groupBy("cuisine").agg(F.count("*").alias("n"))
    same = Window.partitionBy("key").orderBy(F.desc("n"), "cuisine").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return spellings.withColumn("key", spelling_key("cuisine")).select("cuisine", F.first("cuisine").over(same).alias("usual"))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review, with the earliest step it arrived in.

    Cuisines get their usual spelling, evaluations become ``Positive``, ``Negative`` or
    null.  Rows that are then equal in all columns but the step are one review; nulls
    are equal.  Cleaning the result again changes nothing.
    """
    usual = reviews.join(cuisine_spellings(reviews), "cuisine", "left").withColumn("cuisine", F.col("usual"))
    plain = F.lower(F.btrim("evaluation", F.lit(WHITE_SPACE)))
    evaluation = F.when(plain == "positive", "Positive").when(plain == "negative", "Negative")
    return usual.withColumn("evaluation", evaluation).groupBy(*REVIEW).agg(F.min("step").alias("step"))


def merge_exports(restaurants: DataFrame) -> DataFrame:
    """One document per restaurant id, with each inspection of any of its documents once.

    Inspections are ordered by date, grade and score, nulls first; those equal in all three
    are one.  The other columns come from one document, the last in their own order.
    ``documents`` counts the documents merged.
    """
    about = ("name", "borough", "cuisine", "address")
    known = F.filter(F.coalesce("grades", F.array()), lambda g: g.isNotNull())
    merged = restaurants.groupBy("restaurant_id").agg(
        F.max(F.struct(*about)).alias("about"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list(known)))).alias("grades"),
        F.count("*").alias("documents"),
    )
    return merged.select("restaurant_id", *[f"about.{c}" for c in about], "grades", "documents")


def once(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` without repeats, partitioned by ``keys``.

    ``distinct`` keeps all rows of a task in hash tables, before the shuffle and after
    it.  Sorted rows need less memory, and give it back when it runs short.
    """
    same = Window.partitionBy(*keys, *[c for c in rows.columns if c not in keys]).orderBy(*keys)
    numbered = rows.repartition(*keys).withColumn("_copy", F.row_number().over(same))
    return numbered.where("_copy = 1").drop("_copy")
