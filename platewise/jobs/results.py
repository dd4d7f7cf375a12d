"""Jobs over per-batch result files: non-empty batches, numbering, merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.jobs import table_path
from platewise.operators import results
from platewise.plans import consolidate
from platewise.session import run_folder
from platewise.sources.tables import read_batch_outputs


def _outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_batch_outputs(spark, table_path(data_dir, "batch_outputs"))


def drop_empty_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches with at least one result line, with their line counts."""
    return results.non_empty_batches(_outputs(spark, data_dir))


def number_time_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty batches numbered 1, 2, 3... in batch-time order."""
    return results.number_batches(results.non_empty_batches(_outputs(spark, data_dir)))


def compact_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch's part files rewritten as one output per batch."""
    folder = run_folder(spark, "compact_results")
    return consolidate.compact_results(_outputs(spark, data_dir), f"{folder}/compact")


def consolidate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty batches merged into one numbered output per time step."""
    folder = run_folder(spark, "consolidate_results")
    return consolidate.consolidate_results(
        _outputs(spark, data_dir), f"{folder}/merged"
    )


# Reference SQL (DuckDB, over the tables as views under their names) for the
# jobs above; tests compare each job with its statement.

_PIECES = (
    "SELECT batch_dir, file_name, string_split(content, chr(10)) AS pieces FROM batch_outputs "
    "WHERE starts_with(file_name, 'part-')"
)

_FILE_LINES = (
    "SELECT batch_dir, file_name, p.i, p.pieces[p.i] AS line FROM ("
    "SELECT batch_dir, file_name, pieces, unnest(range(1, len(pieces) + 1)) AS i, "
    "len(pieces) - CASE WHEN pieces[len(pieces)] = '' THEN 1 ELSE 0 END AS n "
    f"FROM ({_PIECES})) p WHERE p.i <= p.n"
)

COMPACT_RESULTS_SQL = (
    "SELECT batch_dir, row_number() OVER (PARTITION BY batch_dir ORDER BY file_name, i)::BIGINT "
    f"AS line_no, line FROM ({_FILE_LINES})"
)

DROP_EMPTY_BATCHES_SQL = (
    f"SELECT batch_dir, COUNT(*)::BIGINT AS lines FROM ({_FILE_LINES}) GROUP BY batch_dir"
)

NUMBER_TIME_STEPS_SQL = (
    "SELECT batch_dir, row_number() OVER (ORDER BY TRY_CAST(substr(batch_dir, 2) AS BIGINT), "
    f"batch_dir)::BIGINT AS time_step FROM ({DROP_EMPTY_BATCHES_SQL})"
)

CONSOLIDATE_RESULTS_SQL = (
    "SELECT n.time_step, c.batch_dir, c.line_no, c.line "
    f"FROM ({COMPACT_RESULTS_SQL}) c JOIN ({NUMBER_TIME_STEPS_SQL}) n USING (batch_dir)"
)
