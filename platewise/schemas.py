"""Declared schemas for every dataset the jobs read or write.

Inputs are always read with one of these schemas, never inferred, so a
malformed or partial file cannot silently change a column's type.
"""

from pyspark.sql import types as T

GRADE = T.StructType(
    [
        T.StructField("date", T.TimestampType()),
        T.StructField("grade", T.StringType()),
        T.StructField("score", T.LongType()),
    ]
)

ADDRESS = T.StructType(
    [
        T.StructField("building", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("coord", T.ArrayType(T.DoubleType())),
    ]
)

# Nested restaurant documents with their inspection history.
RESTAURANTS = T.StructType(
    [
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("cuisine", T.StringType()),
        T.StructField("address", ADDRESS),
        T.StructField("grades", T.ArrayType(GRADE)),
    ]
)

# The seven fields of one review, as written in a JSON Lines review file.
REVIEW_FIELDS = T.StructType(
    [
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("cuisine", T.StringType()),
        T.StructField("date", T.LongType()),
        T.StructField("evaluation", T.StringType()),
        T.StructField("points", T.LongType()),
    ]
)

REVIEW_COLUMNS = [f.name for f in REVIEW_FIELDS.fields]

# The flat review feed: the seven fields plus the arrival step and time.
REVIEWS = T.StructType(
    REVIEW_FIELDS.fields
    + [
        T.StructField("step", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Raw lines of JSON Lines review files, one row per line.
REVIEW_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Files of the per-batch result folders, one row per file.
BATCH_OUTPUTS = T.StructType(
    [
        T.StructField("batch_dir", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

# Ascending slice boundaries; slice i is [bound i, bound i+1).
SLICE_BOUNDS = T.StructType(
    [
        T.StructField("bound_no", T.LongType()),
        T.StructField("bound_at", T.TimestampType()),
        T.StructField("epoch_seconds", T.LongType()),
    ]
)

STATS_COLUMNS = ["review_count", "negative_count", "net_points"]
RANKING_COLUMNS = ["cuisine", *STATS_COLUMNS, "avg_points"]
