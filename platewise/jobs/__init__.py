"""Ready-to-run jobs over a data folder.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as ``<name>.parquet`` (restaurants, reviews, review_lines,
batch_outputs, slice_bounds), and returns a DataFrame.  Jobs that write
results put them in a fresh run folder under the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
