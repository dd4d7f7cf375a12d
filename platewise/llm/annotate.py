"""Adding columns that Python code works out from a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.llm.words import BLOCK_BYTES, blocks

_TEXT = "__text"


def annotate(
    docs: DataFrame,
    text: str,
    new: str,
    derive: Callable[[], Callable[[pa.Array], Sequence]],
    keep: Sequence[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns of the schema ``new`` to ``docs``.

    ``derive()`` runs once in each task and returns the function that turns an
    array of texts into one sequence of values for each new column.  ``keep``
    names the columns to carry along (default: all); a smaller ``block_bytes`` takes
    fewer texts at once, and less memory.  An existing column whose
    name equals a new one's, in any case, is replaced, as ``withColumn`` does.
    """
    fields = StructType.fromDDL(new)
    replaced = {f.name.lower() for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in replaced]
    # A text that is carried along anyway is not sent to the function a second time.
    own = text if text in kept else _TEXT
    source = docs.select(*[F.col(f"`{c}`") for c in kept], *([] if text in kept else [F.col(text).alias(_TEXT)]))
    schema = StructType([*source.schema.fields[: len(kept)], *fields.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = derive()
        for batch in batches:
            for part in blocks(batch, own, size=block_bytes):
                found = values(part.column(own))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(kept)], *(x if isinstance(x, pa.Array) else pa.array(x) for x in found)],
                    names=schema.names,
                )

    return source.mapInArrow(run, schema)
