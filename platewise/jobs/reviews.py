"""Jobs over the flat review table: statistics, rankings and their outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.json_lines import encode_review
from platewise.jobs import table_path
from platewise.operators import ranking, stats, windows
from platewise.operators.positions import with_positions
from platewise.operators.slicing import assign_slices, filter_date_range as in_range
from platewise.plans import batch, prepare
from platewise.schemas import REVIEW_COLUMNS, STATS_COLUMNS
from platewise.session import run_folder
from platewise.sinks.writers import replace_table
from platewise.sources.tables import read_reviews, read_slice_bounds

DEFAULT_LENGTH = 4
DEFAULT_SLIDE = 4
#: Reviews arrive in steps 0 to 15, one for each quarter of four years.
LAST_STEP = 15


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reviews(spark, table_path(data_dir, "reviews"))


def _bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_slice_bounds(spark, table_path(data_dir, "slice_bounds"))


def project_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review reduced to cuisine, evaluation and points."""
    return stats.project_measures(_reviews(spark, data_dir))


def signed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review with its points signed: negative reviews subtract."""
    return stats.with_signed_points(_reviews(spark, data_dir))


def cuisine_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cuisine: reviews, negative reviews and net points."""
    return stats.cuisine_stats(_reviews(spark, data_dir))


def count_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of cuisine groups among valid reviews (null is a group)."""
    return stats.cuisine_stats(_reviews(spark, data_dir)).agg(
        F.count("*").alias("cuisine_count")
    )


def total_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of valid reviews (with points), repeats counted."""
    return _reviews(spark, data_dir).agg(
        F.count_if(F.col("points").isNotNull()).alias("total_reviews")
    )


def mean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reviews per cuisine group, before any filter."""
    return stats.mean_reviews(stats.cuisine_stats(_reviews(spark, data_dir)))


def negative_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cuisine, the share of negative reviews in percent."""
    return ranking.with_negative_pct(
        stats.cuisine_stats(_reviews(spark, data_dir))
    ).select("cuisine", "review_count", "negative_count", "negative_pct")


def avg_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cuisine, net points per review."""
    return ranking.with_avg_points(
        stats.cuisine_stats(_reviews(spark, data_dir))
    ).select("cuisine", "review_count", "net_points", "avg_points")


def _with_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.derive_metrics(stats.cuisine_stats(_reviews(spark, data_dir)))


def filter_enough_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuisines with at least the mean number of reviews."""
    return (
        _with_mean(spark, data_dir)
        .where(ranking.enough_reviews())
        .select("cuisine", *STATS_COLUMNS)
    )


def filter_negative_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuisines whose negative share is below 10 %."""
    return (
        stats.cuisine_stats(_reviews(spark, data_dir))
        .where(ranking.few_negatives(ranking.DEFAULT_MAX_NEGATIVE_PCT, False))
    )


def filter_negative_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuisines with at least the mean count and at most 10 % negative."""
    return ranking.keep_ranked(
        _with_mean(spark, data_dir), ranking.DEFAULT_MAX_NEGATIVE_PCT, True
    ).select("cuisine", *STATS_COLUMNS)


def sort_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cuisines ordered by average points (rank column), unfiltered."""
    return ranking.sort_stats(stats.cuisine_stats(_reviews(spark, data_dir)))


def rank_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch ranking: written to a result folder (rows without points
    set aside), returned as read back."""
    folder = run_folder(spark, "rank_cuisines")
    run = batch.run_ranking(
        _reviews(spark, data_dir), f"{folder}/ranking", f"{folder}/set_aside"
    )
    return run.ranking


def rank_cuisines_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch ranking with the stream rule: 10 % negative is kept."""
    return ranking.rank_cuisines(_reviews(spark, data_dir), inclusive=True)


def write_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a result location with the batch ranking and return what is there
    afterwards."""
    path = f"{run_folder(spark, 'write_ranking')}/ranking"
    replace_table(ranking.rank_cuisines(_reviews(spark, data_dir)), path)
    return spark.read.parquet(path)


def rank_cuisines_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch ranking within each borough, to compare districts; a null borough
    is one of them."""
    path = f"{run_folder(spark, 'rank_cuisines_by_borough')}/ranking"
    per_borough = stats.cuisine_stats(_reviews(spark, data_dir), ["borough"])
    replace_table(ranking.rank_stats(per_borough, ["borough"], inclusive=False), path)
    return spark.read.parquet(path)


def export_ranking_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch ranking as tuple-text lines, best first."""
    folder = run_folder(spark, "export_ranking_text")
    replace_table(ranking.rank_cuisines(_reviews(spark, data_dir)), f"{folder}/ranking")
    return batch.export_ranking_text(spark.read.parquet(f"{folder}/ranking"), f"{folder}/text")


def _step_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.cuisine_stats(_reviews(spark, data_dir), ["step"])


def cuisine_stats_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival step and cuisine: reviews, negatives and net points."""
    return _step_stats(spark, data_dir)


def join_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per step: cuisine groups and valid reviews."""
    return stats.scope_totals(_step_stats(spark, data_dir), ["step"])


def attach_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per step and cuisine: the stats and the step's totals."""
    return stats.attach_totals(_step_stats(spark, data_dir), ["step"])


def sort_each_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per step, every cuisine with its rank by average points."""
    return ranking.sort_stats(_step_stats(spark, data_dir), ["step"])


def derive_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per step and cuisine: stats, average points and the step's mean count."""
    return ranking.derive_metrics(_step_stats(spark, data_dir), ["step"])


def project_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per step, the cuisines kept by the stream rule, ranking columns only."""
    kept = ranking.keep_ranked(
        ranking.derive_metrics(_step_stats(spark, data_dir), ["step"]),
        ranking.DEFAULT_MAX_NEGATIVE_PCT,
        True,
    )
    return kept.select("step", "cuisine", *STATS_COLUMNS, "avg_points")


def _window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_stats(_reviews(spark, data_dir), DEFAULT_LENGTH, DEFAULT_SLIDE)


def window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window of 4 steps: cuisine groups and valid reviews."""
    return stats.scope_totals(_window_stats(spark, data_dir), ["end_step"])


def cuisine_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who rose, fell, entered or left: each yearly window's ranking beside that
    of the year before."""
    ranked = ranking.rank_stats(_window_stats(spark, data_dir), ["end_step"], inclusive=True)
    return ranking.rank_changes(ranked, "end_step", DEFAULT_LENGTH, LAST_STEP)


def trailing_cuisine_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: its cuisine count and that count summed over the
    windows ending in the last window length of steps."""
    totals = stats.scope_totals(_window_stats(spark, data_dir), ["end_step"])
    return windows.trailing_sum(
        totals, "cuisine_count", DEFAULT_LENGTH, "trailing_count"
    ).select("end_step", "cuisine_count", "trailing_count")


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews dated within the slice range."""
    return in_range(_reviews(spark, data_dir), _bounds(spark, data_dir))


def assign_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each in-range review with the slice its date falls in."""
    return assign_slices(
        _reviews(spark, data_dir).select("restaurant_id", "date", "step"),
        _bounds(spark, data_dir),
    )


# Full tie-break for the date order of stored reviews.
STORED_REVIEW_ORDER = [*prepare.REVIEW_ORDER, "step", "arrived_at"]


def sort_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with its position in date order."""
    positioned = with_positions(_reviews(spark, data_dir), STORED_REVIEW_ORDER)
    return positioned.select(
        "pos", "restaurant_id", "date", "cuisine", "evaluation", "points", "step"
    )


def encode_review_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review with its JSON Lines text (nulls kept)."""
    return _reviews(spark, data_dir).select(
        *REVIEW_COLUMNS, encode_review().alias("line")
    )


def write_time_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews written as one JSON Lines output per slice of their date, in gzip files:
    plain text takes more room than all else that the job stores."""
    folder = run_folder(spark, "write_time_slices")
    return prepare.write_time_slices(
        _reviews(spark, data_dir), _bounds(spark, data_dir), f"{folder}/slices", compression="gzip"
    )


# Reference SQL (DuckDB, over the tables as views under their names) for the
# jobs above; tests compare each job with its statement.

VALID_REVIEWS_SQL = "SELECT * FROM reviews WHERE points IS NOT NULL"

_STATS = (
    "SELECT {keys} cuisine, COUNT(*)::BIGINT AS review_count, "
    "(COUNT(*) FILTER (WHERE evaluation = 'Negative'))::BIGINT AS negative_count, "
    "SUM(CASE WHEN evaluation = 'Negative' THEN -points ELSE points END)::BIGINT AS net_points "
    "FROM ({valid}) v GROUP BY {keys} cuisine"
)

CUISINE_STATS_SQL = _STATS.format(keys="", valid=VALID_REVIEWS_SQL)
CUISINE_STATS_PER_STEP_SQL = _STATS.format(keys="step,", valid=VALID_REVIEWS_SQL)

PROJECT_MEASURES_SQL = "SELECT cuisine, evaluation, points FROM reviews"

SIGNED_POINTS_SQL = (
    "SELECT cuisine, evaluation, points, "
    "CASE WHEN evaluation = 'Negative' THEN -points ELSE points END AS signed FROM reviews"
)

COUNT_CUISINES_SQL = f"SELECT COUNT(*)::BIGINT AS cuisine_count FROM ({CUISINE_STATS_SQL}) s"

TOTAL_REVIEWS_SQL = "SELECT COUNT(points)::BIGINT AS total_reviews FROM reviews"

MEAN_REVIEWS_SQL = (
    f"SELECT (SUM(review_count) / COUNT(*))::DOUBLE AS mean_reviews FROM ({CUISINE_STATS_SQL}) s"
)

NEGATIVE_PCT_SQL = (
    "SELECT cuisine, review_count, negative_count, "
    f"negative_count / review_count * 100 AS negative_pct FROM ({CUISINE_STATS_SQL}) s"
)

AVG_POINTS_SQL = (
    "SELECT cuisine, review_count, net_points, net_points / review_count AS avg_points "
    f"FROM ({CUISINE_STATS_SQL}) s"
)

# Stats of one scope with avg_points and the scope's mean count.
_METRICS = (
    "SELECT *, net_points / review_count AS avg_points, "
    "(SUM(review_count) OVER (PARTITION BY {part}) / COUNT(*) OVER (PARTITION BY {part}))::DOUBLE "
    "AS mean_reviews FROM ({stats}) s"
)
_METRICS_ALL = _METRICS.format(part="NULL", stats=CUISINE_STATS_SQL)
_METRICS_STEP = _METRICS.format(part="step", stats=CUISINE_STATS_PER_STEP_SQL)

FILTER_ENOUGH_REVIEWS_SQL = (
    "SELECT cuisine, review_count, negative_count, net_points "
    f"FROM ({_METRICS_ALL}) m WHERE review_count >= mean_reviews"
)

FILTER_NEGATIVE_STRICT_SQL = (
    f"SELECT * FROM ({CUISINE_STATS_SQL}) s WHERE negative_count / review_count * 100 < 10"
)

FILTER_NEGATIVE_INCLUSIVE_SQL = (
    "SELECT cuisine, review_count, negative_count, net_points "
    f"FROM ({_METRICS_ALL}) m "
    "WHERE review_count >= mean_reviews AND negative_count / review_count * 100 <= 10"
)

_RANKED = (
    "SELECT {keys} cuisine, review_count, negative_count, net_points, avg_points, "
    "row_number() OVER (PARTITION BY {part} ORDER BY avg_points DESC, cuisine ASC NULLS FIRST) AS rank "
    "FROM ({metrics}) m WHERE {where}"
)

SORT_RANKING_SQL = _RANKED.format(keys="", part="NULL", metrics=_METRICS_ALL, where="TRUE")

RANK_CUISINES_SQL = _RANKED.format(
    keys="",
    part="NULL",
    metrics=_METRICS_ALL,
    where="review_count >= mean_reviews AND negative_count / review_count * 100 < 10",
)

RANK_CUISINES_INCLUSIVE_SQL = _RANKED.format(
    keys="",
    part="NULL",
    metrics=_METRICS_ALL,
    where="review_count >= mean_reviews AND negative_count / review_count * 100 <= 10",
)

JOIN_TOTALS_SQL = (
    "SELECT step, COUNT(*)::BIGINT AS cuisine_count, SUM(review_count)::BIGINT AS total_reviews "
    f"FROM ({CUISINE_STATS_PER_STEP_SQL}) s GROUP BY step"
)

ATTACH_TOTALS_SQL = (
    "SELECT s.*, t.cuisine_count, t.total_reviews "
    f"FROM ({CUISINE_STATS_PER_STEP_SQL}) s JOIN ({JOIN_TOTALS_SQL}) t USING (step)"
)

SORT_EACH_BATCH_SQL = _RANKED.format(keys="step,", part="step", metrics=_METRICS_STEP, where="TRUE")

DERIVE_METRICS_SQL = _METRICS_STEP

PROJECT_RANKING_SQL = (
    "SELECT step, cuisine, review_count, negative_count, net_points, avg_points "
    f"FROM ({_METRICS_STEP}) m "
    "WHERE review_count >= mean_reviews AND negative_count / review_count * 100 <= 10"
)

# Per-step ranking with the stream rule (also the streaming per-batch job).
RANK_PER_STEP_SQL = _RANKED.format(
    keys="step,",
    part="step",
    metrics=_METRICS_STEP,
    where="review_count >= mean_reviews AND negative_count / review_count * 100 <= 10",
)


def window_stats_sql(length: int, slide: int, last_step: int = 15) -> str:
    """Cuisine stats per window: each step joined to the windows covering it."""
    return (
        "SELECT w.e AS end_step, v.cuisine, COUNT(*)::BIGINT AS review_count, "
        "(COUNT(*) FILTER (WHERE v.evaluation = 'Negative'))::BIGINT AS negative_count, "
        "SUM(CASE WHEN v.evaluation = 'Negative' THEN -v.points ELSE v.points END)::BIGINT AS net_points "
        f"FROM ({VALID_REVIEWS_SQL}) v JOIN (SELECT range AS e FROM range(0, {last_step + 1}) "
        f"WHERE (range + 1) % {slide} = 0) w "
        f"ON v.step BETWEEN w.e - {length - 1} AND w.e GROUP BY w.e, v.cuisine"
    )


def rank_windows_sql(length: int, slide: int) -> str:
    metrics = _METRICS.format(part="end_step", stats=window_stats_sql(length, slide))
    return _RANKED.format(
        keys="end_step,",
        part="end_step",
        metrics=metrics,
        where="review_count >= mean_reviews AND negative_count / review_count * 100 <= 10",
    )


CUISINE_RANK_CHANGES_SQL = (
    f"WITH ranked AS ({rank_windows_sql(4, 4)}) "
    "SELECT * FROM (SELECT COALESCE(a.end_step, b.end_step + 4) AS end_step, "
    "COALESCE(a.cuisine, b.cuisine) AS cuisine, a.rank, b.rank AS previous_rank, "
    "b.rank - a.rank AS rank_change FROM ranked a FULL JOIN ranked b "
    "ON a.end_step = b.end_step + 4 AND a.cuisine IS NOT DISTINCT FROM b.cuisine) "
    "WHERE end_step <= 15"
)

WINDOW_TOTALS_SQL = (
    "SELECT end_step, COUNT(*)::BIGINT AS cuisine_count, SUM(review_count)::BIGINT AS total_reviews "
    f"FROM ({window_stats_sql(4, 4)}) s GROUP BY end_step"
)

TRAILING_CUISINE_COUNT_SQL = (
    "SELECT a.end_step, a.cuisine_count, SUM(b.cuisine_count)::BIGINT AS trailing_count "
    f"FROM ({WINDOW_TOTALS_SQL}) a JOIN ({WINDOW_TOTALS_SQL}) b "
    "ON b.end_step > a.end_step - 4 AND b.end_step <= a.end_step "
    "GROUP BY a.end_step, a.cuisine_count"
)

FILTER_DATE_RANGE_SQL = (
    "SELECT * FROM reviews WHERE date >= (SELECT MIN(epoch_seconds) FROM slice_bounds) "
    "AND date < (SELECT MAX(epoch_seconds) FROM slice_bounds)"
)

SLICES_SQL = (
    "SELECT (row_number() OVER (ORDER BY epoch_seconds) - 1)::BIGINT AS slice, "
    "epoch_seconds AS lo, lead(epoch_seconds) OVER (ORDER BY epoch_seconds) AS hi FROM slice_bounds"
)

ASSIGN_INTERVALS_SQL = (
    "SELECT r.restaurant_id, r.date, r.step, s.slice FROM reviews r "
    f"JOIN ({SLICES_SQL}) s ON r.date >= s.lo AND r.date < s.hi"
)

SORT_REVIEWS_SQL = (
    "SELECT row_number() OVER (ORDER BY date NULLS FIRST, restaurant_id NULLS FIRST, "
    "name NULLS FIRST, borough NULLS FIRST, cuisine NULLS FIRST, evaluation NULLS FIRST, "
    "points NULLS FIRST, step NULLS FIRST, arrived_at NULLS FIRST)::BIGINT AS pos, "
    "restaurant_id, date, cuisine, evaluation, points, step FROM reviews"
)


def ranked_sql(valid: str, keys: tuple[str, ...], strict: bool) -> str:
    """Ranking of the rows of ``valid`` per ``keys`` (the whole input when
    empty), by the batch rule (``strict``) or the stream rule."""
    key_list = "".join(f"{k}," for k in keys)
    part = ", ".join(keys) or "NULL"
    stats = _STATS.format(keys=key_list, valid=valid)
    rule = "<" if strict else "<="
    return _RANKED.format(
        keys=key_list,
        part=part,
        metrics=_METRICS.format(part=part, stats=stats),
        where=f"review_count >= mean_reviews AND negative_count / review_count * 100 {rule} 10",
    )


def windowed_sql(valid: str, length: int, slide: int, last_step: int = 15) -> str:
    """Rows of ``valid`` copied into every window (by ``end_step``) that
    covers their step."""
    return (
        f"SELECT w.e AS end_step, v.* FROM ({valid}) v JOIN (SELECT range AS e "
        f"FROM range(0, {last_step + 1}) WHERE (range + 1) % {slide} = 0) w "
        f"ON v.step BETWEEN w.e - {length - 1} AND w.e"
    )


RANK_CUISINES_BY_BOROUGH_SQL = ranked_sql(VALID_REVIEWS_SQL, ("borough",), strict=True)
