"""Consolidation of per-batch result folders into one numbered series."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewise.operators.results import numbered_lines, result_lines
from platewise.session import ensure_checkpoint_dir
from platewise.sinks.writers import write_lines


def _settled(lines: DataFrame) -> DataFrame:
    """Worked out once, so that the rows returned are those that were written."""
    ensure_checkpoint_dir(lines.sparkSession)
    return lines.checkpoint()


def compact_results(outputs: DataFrame, path: str) -> DataFrame:
    """Rewrite each batch's part files as one output per batch under
    ``path``, every line kept in order, and return (batch_dir, line_no, line).

    A batch's result is one ranking (a line per cuisine), so one task writes
    each batch.
    """
    lines = _settled(result_lines(outputs))
    out = lines.repartition("batch_dir").sortWithinPartitions("batch_dir", "line_no")
    write_lines(out, path, "line", ["batch_dir"])
    return lines


def consolidate_results(outputs: DataFrame, path: str) -> DataFrame:
    """Merge each non-empty batch into one output per time step under
    ``path`` (the batch folders are only read) and return (time_step,
    batch_dir, line_no, line)."""
    lines = _settled(numbered_lines(outputs))
    out = lines.repartition("time_step").sortWithinPartitions("time_step", "line_no")
    write_lines(out, path, "line", ["time_step"])
    return lines
