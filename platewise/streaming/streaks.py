"""Streaks of negative reviews, followed per restaurant while reviews arrive.

Reviews are first gathered per step, so that repeated deliveries count once and
their order within the step is settled when it closes.  Closed steps then go, in
order, to a small state per restaurant: how many negative reviews it has had in a
row, and when the first of them was.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from platewise.functions.measures import is_negative, window_end_step
from platewise.operators.cleaning import once
from platewise.schemas import REVIEW_COLUMNS
from platewise.sinks.writers import replace_table
from platewise.streaming.jobs import LateRowsDropped
from platewise.streaming.sources import EVENT_TIME, step_events

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}
ALERT = "restaurant_id string, step bigint, date bigint, first_date bigint"
STREAK = f"{ALERT}, run bigint, is_alert boolean, is_last boolean"
KEPT = tuple(c for c in (*REVIEW_COLUMNS, "arrived_at") if c not in ("cuisine", "evaluation", "points"))


def closed_reviews(reviews: DataFrame, clock: DataFrame | None = None, delay_steps: int = 0) -> DataFrame:
    """Per restaurant, step and date, how many different reviews were negative and how
    many were not; emitted once the step is over."""
    events = step_events(reviews, clock, delay_steps, keep=KEPT)
    told_apart_by = F.struct("name", "borough", "cuisine", "evaluation", "points", "arrived_at")
    closed = events.groupBy(F.window(EVENT_TIME, "1 second").alias("window"), "restaurant_id", "date").agg(
        F.collect_set(F.when(~F.col("is_tick"), told_apart_by)).alias("reviews")
    )
    negative = F.size(F.filter("reviews", lambda r: is_negative(r["evaluation"])))
    return closed.where(F.size("reviews") > 0).select(
        "restaurant_id",
        window_end_step("window").alias("step"),
        "date",
        negative.cast("bigint").alias("negative"),
        (F.size("reviews") - negative).cast("bigint").alias("other"),
    )


def alerts(
    rows: Iterable[tuple[int, int, int, int]], length: int, run: int = 0, first_date: int | None = None
) -> tuple[list[tuple[int, int, int | None]], int, int | None]:
    """Follow one restaurant's (step, date, negative, other) rows, in order.

    ``run`` negative reviews since ``first_date`` came before them.  Returns the
    (step, date, first_date) of each streak that reaches ``length``, and the
    streak that is open at the end.
    """
    found = []
    for step, date, negative, other in rows:
        if other:
            run = 0
        if negative:
            if not run:
                first_date = date
            if run < length <= run + negative:
                found.append((step, date, first_date))
            run += negative
    return found, run, first_date if run else None


class FollowStreaks(StatefulProcessor):
    """Keeps each restaurant's open streak."""

    def __init__(self, length: int):
        self.length = length

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.open = handle.getValueState("open", "run bigint, first_date bigint")

    def handleInputRows(self, key: tuple[str], rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = self.open.get() if self.open.exists() else ()
        ordered = sorted((r.step, r.date, r.negative, r.other) for r in rows)
        found, run, first_date = alerts(ordered, self.length, *before)
        if run:
            self.open.update((run, first_date))
        elif before:
            self.open.clear()
        for step, date, first in found:
            yield Row(restaurant_id=key[0], step=step, date=date, first_date=first)

    def close(self) -> None:
        pass


def negative_streaks(closed: DataFrame, length: int = 3) -> DataFrame:
    """One alert per streak of negative reviews, at the review that makes it ``length`` long.

    ``closed`` comes from ``closed_reviews``.  A restaurant's reviews follow each other
    by step, then date; of those of one date the negative ones come last.  A review
    that isn't negative ends the streak.  A task holds what one restaurant was sent
    since the last micro-batch, as one row for each date.  The query needs Spark's
    RocksDB state store (``STATE_STORE``).
    """
    if length < 1:
        raise ValueError("a streak has at least one review")
    return closed.groupBy("restaurant_id").transformWithState(FollowStreaks(length), ALERT, "append", "none")


def review_counts(reviews: DataFrame) -> DataFrame:
    """What ``closed_reviews`` returns, for stored reviews."""
    keys = ("restaurant_id", "step", "date")
    told = once(reviews.select(*REVIEW_COLUMNS, "step", "arrived_at"), *keys)
    negative = F.count_if(is_negative())
    return told.groupBy(*keys).agg(negative.alias("negative"), (F.count("*") - negative).alias("other"))


def follow_streaks(closed: DataFrame, length: int = 3) -> DataFrame:
    """The streaks in stored rows of ``closed_reviews``: the rows that raise an alert
    (``is_alert``) and each restaurant's last row (``is_last``), with the number of
    negative reviews in a row up to it (``run``) and the date of the first.

    A row without a step comes first: it stands for a streak that was open before.
    """
    order = Window.partitionBy("restaurant_id").orderBy("step", "date")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = closed.withColumn("sum", F.sum("negative").over(so_far))
    # A row's other reviews come before its negative ones, so these begin a new run.
    ended = F.last(F.when(F.col("other") > 0, F.col("sum") - F.col("negative")), ignorenulls=True).over(so_far)
    runs = counted.withColumn("run", F.col("sum") - F.coalesce(ended, F.lit(0)))
    begins = (F.col("negative") > 0) & (F.col("run") == F.col("negative"))
    found = runs.withColumns(
        {
            "first_date": F.last(F.when(begins, F.col("date")), ignorenulls=True).over(so_far),
            "is_alert": F.col("step").isNotNull() & (F.col("run") >= length) & (F.col("run") - F.col("negative") < length),
            "is_last": F.lead(F.lit(True)).over(order).isNull(),
        }
    )
    return found.where("is_alert or is_last").select("restaurant_id", "step", "date", "first_date", "run", "is_alert", "is_last")


class AlertOnStreaks:
    """``foreachBatch`` handler: the alerts of ``negative_streaks``, for feeds too long for
    a stream's state.

    It takes ``step_events`` with the columns ``KEPT``.  A step is over once the newest
    one is more than ``delay_steps`` ahead.  Under ``path`` it keeps the tables ``events``
    and ``streaks`` (alerts, and the streak of each restaurant that is still open), with a
    partition for every micro-batch, which a retry replaces.
    """

    def __init__(self, path: str, length: int = 3, delay_steps: int = 0):
        if length < 1:
            raise ValueError("a streak has at least one review")
        self.path = path
        self.length = length
        self.delay_steps = delay_steps

    def __call__(self, arrived: DataFrame, batch_id: int) -> None:
        read, rows = arrived.sparkSession.read, arrived.drop(EVENT_TIME)
        replace_table(rows, f"{self.path}/events/batch_id={batch_id}")
        events = read.schema(rows.schema).parquet(f"{self.path}/events")
        step, is_review, is_new = F.col("step"), ~F.col("is_tick"), F.col("batch_id") == batch_id
        over_before, over, oldest = events.agg(
            F.max(F.when(~is_new, step)) - self.delay_steps, F.max(step) - self.delay_steps, F.min(F.when(is_new & is_review, step))
        ).first()
        closing = events.where(is_review & (step < F.lit(over)))
        if over_before is not None:
            if oldest is not None and oldest < over_before:
                raise LateRowsDropped(f"reviews of step {oldest} came when it was over")
            closing = closing.where(step >= over_before)
        closed = review_counts(closing)
        if batch_id:
            before = read.schema(STREAK).parquet(f"{self.path}/streaks/batch_id={batch_id - 1}").where("is_last and run > 0")
            closed = closed.union(
                before.select("restaurant_id", F.lit(None).cast("bigint"), "first_date", "run", F.lit(0).cast("bigint"))
            )
        found = follow_streaks(closed, self.length).where("is_alert or run > 0")
        replace_table(found, f"{self.path}/streaks/batch_id={batch_id}")
