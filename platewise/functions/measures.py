"""Column expressions for review measures.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIVE_LABEL = "Negative"
POSITIVE_LABEL = "Positive"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_negative(evaluation: str | Column = "evaluation") -> Column:
    """True only for the exact label ``Negative``.

    A null evaluation, ``negative`` or ``Negative `` with a trailing space is
    not negative.
    """
    return F.coalesce(_col(evaluation) == F.lit(NEGATIVE_LABEL), F.lit(False))


def signed_points(
    evaluation: str | Column = "evaluation", points: str | Column = "points"
) -> Column:
    """Points with a sign: a negative review subtracts, any other adds.

    The sign depends only on the row itself, never on its position in the
    data, so sums are independent of order and partitioning.
    """
    p = _col(points)
    return F.when(is_negative(evaluation), -p).otherwise(p)


def negative_pct(
    negative_count: str | Column = "negative_count",
    review_count: str | Column = "review_count",
) -> Column:
    """Share of negative reviews in percent: divide first, then times 100.

    The order matters on a boundary: 7 / 100 * 100 is 7.000000000000001.
    """
    return _col(negative_count) / _col(review_count) * F.lit(100)


def avg_points(
    net_points: str | Column = "net_points",
    review_count: str | Column = "review_count",
) -> Column:
    """Net points per review as a double; may be below zero."""
    return _col(net_points) / _col(review_count)


def label_evaluation(grade: str | Column = "grade") -> Column:
    """``Positive`` for grade exactly ``A``; ``Negative`` for anything else."""
    return F.when(
        F.coalesce(_col(grade) == F.lit("A"), F.lit(False)), F.lit(POSITIVE_LABEL)
    ).otherwise(F.lit(NEGATIVE_LABEL))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch, rounded down, for a TIMESTAMP column.

    A TIMESTAMP is an instant, so the result does not depend on the session
    time zone.
    """
    return F.unix_seconds(_col(ts))


def step_time(step: str | Column = "step") -> Column:
    """Event time for a step index: one step is one second from the epoch.

    Streaming windows, watermarks and state eviction then work in whole
    steps, whatever wall-clock time a slice stands for.
    """
    return F.timestamp_seconds(_col(step))


def window_end_step(window: str | Column = "window") -> Column:
    """The last step a ``window()`` struct over :func:`step_time` covers."""
    return F.unix_seconds(_col(window).getField("end")) - F.lit(1)


def ranking_tuple_text(
    cuisine: str | Column = "cuisine",
    review_count: str | Column = "review_count",
    negative_count: str | Column = "negative_count",
    net_points: str | Column = "net_points",
    avg: str | Column = "avg_points",
) -> Column:
    """One ranking row as tuple text, e.g. ``('Thai', (12, 1, 90, 7.5))``.

    A null cuisine prints as ``None`` without quotes.  The average is
    Spark's double-to-text rendering, which reads back to the same double.
    """
    name = F.coalesce(
        F.concat(F.lit("'"), _col(cuisine), F.lit("'")), F.lit("None")
    )
    return F.concat(
        F.lit("("),
        name,
        F.lit(", ("),
        _col(review_count).cast("string"),
        F.lit(", "),
        _col(negative_count).cast("string"),
        F.lit(", "),
        _col(net_points).cast("string"),
        F.lit(", "),
        _col(avg).cast("string"),
        F.lit("))"),
    )


def slice_file_label(
    index: str | Column, slice_count: str | Column, prefix: str, ext: str
) -> Column:
    """``<prefix>_<index>.<ext>``, the index zero-padded to the digits of the
    slice count (16 slices give two digits: ``my_file_00.json``)."""
    width = F.length(_col(slice_count).cast("string"))
    return F.concat(
        F.lit(f"{prefix}_"),
        F.lpad(_col(index).cast("string"), width, "0"),
        F.lit(f".{ext}"),
    )
