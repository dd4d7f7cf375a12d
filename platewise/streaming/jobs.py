"""Streaming cuisine rankings: per step, per window, per processing tick.

Stats are kept as streaming state (three numbers per window and cuisine),
partially aggregated in each task before the shuffle, and each window is
emitted once, when the stream's time passes its end (append mode).  The
ranking of the windows that closed in a micro-batch runs in
``foreachBatch``, where the batch is an ordinary DataFrame, and is written
into one partition per window with dynamic partition overwrite: a retried
micro-batch replaces its own partitions and never duplicates them.

Per-step ranking is the window case with length 1 and slide 1, so a step
split over several micro-batches, or over a restart, is still ranked once
and whole.
"""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Event
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from platewise.functions.json_lines import step_from_file_name
from platewise.functions.measures import ranking_tuple_text, window_end_step
from platewise.operators.ranking import DEFAULT_MAX_NEGATIVE_PCT, rank_stats
from platewise.operators.stats import stat_aggregates
from platewise.operators.windows import check_window
from platewise.schemas import STATS_COLUMNS
from platewise.sinks.writers import replace_partitions, write_lines
from platewise.sources.review_files import classify_lines, invalid_lines, valid_reviews_from_lines
from platewise.streaming.sources import EVENT_TIME, stream_slice_clock

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10


def windowed_stats(
    events: DataFrame, length: int = 1, slide: int = 1, scope: str = "end_step"
) -> DataFrame:
    """Streaming cuisine stats per window of steps, emitted when closed.

    Columns: ``scope`` (the window's last step), cuisine, review_count,
    negative_count, net_points.  Windows without valid reviews give nothing.
    """
    check_window(length, slide)
    size = f"{length} seconds", f"{slide} seconds"
    if length == slide:
        found = events.groupBy(F.window(EVENT_TIME, *size).alias("window"), "cuisine").agg(*stat_aggregates())
    else:
        found = _sum_stats(_stats_by_step(events).withColumn("window", F.window("arrival", *size)))
    found = found.where(F.col("review_count") > 0)
    return found.select(window_end_step("window").alias(scope), "cuisine", *STATS_COLUMNS)


def _stats_by_step(events: DataFrame, *keys: str) -> DataFrame:
    """Stats of each arrival step, for windows that overlap: they then share a row
    for each cuisine of a step, and no review is copied."""
    step = F.window(EVENT_TIME, "1 second").alias("arrival")
    return events.groupBy(step, *keys, "cuisine").agg(*stat_aggregates()).where(F.col("review_count") > 0)


def _sum_stats(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window", "cuisine").agg(*[F.sum(c).alias(c) for c in STATS_COLUMNS])


def dated_window_stats(
    events: DataFrame, slices: int, length: int = 4, slide: int = 4, delay_steps: int = 1
) -> DataFrame:
    """Streaming cuisine stats per window of review dates, emitted when closed.

    ``events`` have the ``slice`` of their date, from 0 to ``slices`` - 1, besides
    the step in which they arrived.  A window of slices stays open for
    ``delay_steps`` more steps; what arrives later does not count in it.
    """
    check_window(length, slide)
    # A window takes what arrived from the first slice on until it closes.
    reach = max(slices + delay_steps, slide)
    arrivals = F.window(
        "arrival", f"{reach} seconds", f"{slide} seconds", f"{(delay_steps - reach) % slide} seconds"
    )
    end = window_end_step("window") - delay_steps
    parts = _stats_by_step(events, "slice").withColumn("window", arrivals)
    # Ticks have no slice.  A plain comparison would let the optimizer drop them
    # before they move the stream's time.
    at = F.coalesce("slice", F.lit(-1))
    covered = at.between(end - (length - 1), end) & (end < slices)
    return _sum_stats(parts.where(covered)).select(end.alias("end_step"), "cuisine", *STATS_COLUMNS)


def windowed_row_counts(
    events: DataFrame, length: int = 4, slide: int = 4
) -> DataFrame:
    """Streaming count of all review rows per window (ticks excluded)."""
    check_window(length, slide)
    win = F.window(EVENT_TIME, f"{length} seconds", f"{slide} seconds")
    return (
        events.groupBy(win.alias("window"))
        .agg(F.count_if(~F.col("is_tick")).alias("rows"))
        .where(F.col("rows") > 0)
        .select(window_end_step("window").alias("end_step"), "rows")
    )


class RankClosedWindows:
    """``foreachBatch`` handler: rank the windows closed in a micro-batch and
    replace their partitions under ``path``.

    With ``text_path`` each ranking is also written as tuple-text lines, one
    folder per window.  With ``preview_path`` the first rows of each window's ranking are also
    logged and written there, as shown while the stream runs.
    """

    def __init__(
        self,
        path: str,
        scope: str = "end_step",
        max_negative_pct: float = DEFAULT_MAX_NEGATIVE_PCT,
        inclusive: bool = True,
        preview_path: str | None = None,
        preview_rows: int = PREVIEW_ROWS,
        text_path: str | None = None,
    ):
        self.path = path
        self.scope = scope
        self.max_negative_pct = max_negative_pct
        self.inclusive = inclusive
        self.preview_path = preview_path
        self.preview_rows = preview_rows
        self.text_path = text_path

    def __call__(self, stats: DataFrame, batch_id: int) -> None:
        ranked = rank_stats(stats, [self.scope], self.max_negative_pct, self.inclusive)
        ranked = ranked.persist()
        try:
            replace_partitions(ranked, self.path, [self.scope])
            if self.text_path:
                lines = ranked.select(self.scope, "rank", ranking_tuple_text().alias("line"))
                lines = lines.repartition(self.scope).sortWithinPartitions(self.scope, "rank")
                write_lines(lines, self.text_path, "line", [self.scope], dynamic=True)
            if self.preview_path:
                preview = ranked.where(F.col("rank") <= self.preview_rows)
                replace_partitions(preview, self.preview_path, [self.scope])
                for row in preview.orderBy(self.scope, "rank").toLocalIterator():
                    log.info("batch %d %s", batch_id, row.asDict())
        finally:
            ranked.unpersist()


class RankEachMicroBatch:
    """``foreachBatch`` handler for processing-time batches: the rows of one
    micro-batch, whatever their step, are ranked together under
    ``batch_id``."""

    def __init__(
        self,
        path: str,
        max_negative_pct: float = DEFAULT_MAX_NEGATIVE_PCT,
        inclusive: bool = True,
    ):
        self.path = path
        self.max_negative_pct = max_negative_pct
        self.inclusive = inclusive

    def __call__(self, reviews: DataFrame, batch_id: int) -> None:
        from platewise.operators.stats import cuisine_stats

        tagged = reviews.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        stats = cuisine_stats(tagged, ["batch_id"])
        ranked = rank_stats(stats, ["batch_id"], self.max_negative_pct, self.inclusive)
        replace_partitions(ranked, self.path, ["batch_id"])


class StoreReviews:
    """``foreachBatch`` handler: add the valid lines of a micro-batch to the
    table of reviews at ``path`` and the others, with the reason, to
    ``quarantine_path``.  Both have a partition for each micro-batch, which a
    retry replaces."""

    def __init__(self, path: str, quarantine_path: str):
        self.path = path
        self.quarantine_path = quarantine_path

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        batch = F.lit(batch_id).cast("bigint")
        classified = classify_lines(lines).persist()
        try:
            reviews = valid_reviews_from_lines(classified)
            reviews = reviews.withColumns({"step": step_from_file_name(), "batch_id": batch})
            replace_partitions(reviews, self.path, ["batch_id"])
            rejected = invalid_lines(classified).withColumn("batch_id", batch)
            replace_partitions(rejected, self.quarantine_path, ["batch_id"])
        finally:
            classified.unpersist()


def start_stream(
    df: DataFrame,
    checkpoint: str,
    *,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    path: str | None = None,
    partition_by: tuple[str, ...] = (),
    trigger: dict | None = None,
    output_mode: str = "append",
    name: str | None = None,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start ``df`` into a ``foreachBatch`` handler or an exactly-once
    Parquet sink at ``path``.  Restarting with the same ``checkpoint``
    resumes where the last run committed; a new checkpoint starts fresh.

    ``trigger`` defaults to ``{"availableNow": True}``: read everything that
    has arrived, close what the clock allows, then stop.  ``settings`` are session
    settings for this query alone.
    """
    _totals.listen(df.sparkSession)
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    with _session_settings(df.sparkSession, settings or {}):
        return writer.start()


@contextmanager
def _session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Change session settings for a moment.  A query keeps those it was started with."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class LateRowsDropped(RuntimeError):
    """Rows came after the stream's time had passed their windows."""


class ProgressTotals(StreamingQueryListener):
    """Adds up what each run of a query reports, however many batches it takes.  (A query
    itself remembers its last batches only.)"""

    def __init__(self) -> None:
        self._sessions: WeakSet[SparkSession] = WeakSet()
        # By run and batch, so that a batch reported twice counts once.
        self._dropped: defaultdict[str, dict[int, int]] = defaultdict(dict)
        self._observed: defaultdict[str, dict[int, Counter[str]]] = defaultdict(dict)
        self._ended: defaultdict[str, Event] = defaultdict(Event)

    def listen(self, spark: SparkSession) -> None:
        if spark not in self._sessions:
            spark.streams.addListener(self)
            self._sessions.add(spark)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        run, batch = str(progress.runId), progress.batchId
        self._dropped[run][batch] = sum(state.numRowsDroppedByWatermark for state in progress.stateOperators)
        observed: Counter[str] = Counter()
        for row in progress.observedMetrics.values():
            observed.update({name: value or 0 for name, value in row.asDict().items()})
        self._observed[run][batch] = observed

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def take(self, query: StreamingQuery) -> tuple[int, Counter[str]]:
        """Rows dropped for being late and the sums of observed figures of an ended query."""
        run = str(query.runId)
        if not self._ended[run].wait(timeout=120):
            raise TimeoutError(f"the last progress of query {run} has not been reported")
        del self._ended[run]
        observed: Counter[str] = Counter()
        for figures in self._observed.pop(run, {}).values():
            observed.update(figures)
        return sum(self._dropped.pop(run, {}).values()), observed


_totals = ProgressTotals()


def run_until_caught_up(query: StreamingQuery) -> Counter[str]:
    """Wait for an ``availableNow`` query, started by ``start_stream``, to finish; raise its
    failure.  Returns the sums of the figures that the query observes.

    Rows that were dropped for being late are a failure too.
    """
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    dropped, observed = _totals.take(query)
    if dropped:
        raise LateRowsDropped(f"{dropped} late rows or partial counts were dropped")
    return observed


def run_to_end(
    start: Callable[[DataFrame, int], StreamingQuery], slice_bounds: DataFrame, clock_folder: str, delay_steps: int = 0
) -> Counter[str]:
    """Read a bounded backlog to its end, in any order, then close its last windows.

    ``start`` starts the query, on one checkpoint, with a stream of clock ticks
    from ``clock_folder`` and the number of steps that its watermark must wait.  That
    is the number of slices: files may then hold any mix of steps and be paced into
    batches at will.  The folder is empty until the backlog has been read;
    then the last bound's tick lands there, late enough to close all windows and
    ``delay_steps`` more, and the query runs again.  A
    checkpoint closed this way must not be resumed with more rows of the closed
    steps: they would be late.  Returns the sums of the figures that the query
    observes.
    """
    spark = slice_bounds.sparkSession
    wait = max(0, slice_bounds.count() - 1)
    observed: Counter[str] = Counter()
    last = slice_bounds.orderBy(F.desc("bound_no")).limit(1).withColumn("bound_no", F.col("bound_no") + wait + delay_steps)
    for tick in (slice_bounds.limit(0), last):
        tick.write.mode("append").parquet(clock_folder)
        observed += run_until_caught_up(start(stream_slice_clock(spark, clock_folder), wait))
    return observed
