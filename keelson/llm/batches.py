"""Running Python over a table's texts in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelson.operators.workers import ship_package

# Arrays made from a piece are many times its size, and each core of an executor works on one.
PIECE_BYTES = 1 << 20


def pieces(batch: pa.RecordBatch, column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose ``column`` holds about ``size`` bytes (one row at least)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_batches(
    df: DataFrame,
    text: str,
    function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str | StructType,
    done: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Apply ``function`` to pieces of each partition of ``df``, where the rows lie, with no shuffle.

    ``done`` is called at the end of a partition, to free what only its rows needed.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                for piece in pieces(batch, text):
                    out = function(piece)
                    if out is not None and out.num_rows:
                        yield out
        finally:
            done()

    return df.mapInArrow(run, schema)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """The Arrow form of a Spark schema, for the batches a function returns."""
    return to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
