"""Running a Python measure over a text column, one bounded batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Texts handed to a measure at once, in bytes; a longer text comes alone.
BYTES_AT_ONCE = 4 << 20


def small_parts(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts (column number ``text``) stay near :data:`BYTES_AT_ONCE`."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BYTES_AT_ONCE)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def measure_texts(
    rows: DataFrame,
    keys: Sequence[str],
    text: str,
    fields: str,
    start: Callable[[], Callable[[list[bytes]], list[tuple]]],
) -> DataFrame:
    """One output row per input row: its ``keys`` and the ``fields`` measured on ``text``.

    ``start`` runs once per task and returns the measure, a function from the UTF-8
    bytes of some texts (empty for a null) to the values of ``fields`` for each of
    them. Other columns of ``rows`` are not read.
    """
    chosen = rows.select(*(F.col(k) for k in keys), F.col(text).cast("binary").alias(f"{text} "))
    schema = T.StructType([*(rows.schema[k] for k in keys), *T.StructType.fromDDL(fields).fields])
    arrow, n = to_arrow_schema(schema), len(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = start()
        for batch in batches:
            for part in small_parts(batch, n):
                found = measure([raw or b"" for raw in part.column(n).to_pylist()])
                columns = [pa.array(values, f.type) for values, f in zip(zip(*found), list(arrow)[n:])]
                kept = [part.column(i).cast(arrow.field(i).type) for i in range(n)]
                yield pa.RecordBatch.from_arrays([*kept, *columns], schema=arrow)

    return chosen.mapInArrow(run, schema)
