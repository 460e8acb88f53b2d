"""Running Python over batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of a string column as UTF-8 bytes."""
    return column.cast(pa.large_binary()).to_pylist()


def map_batches(df: DataFrame, schema: str, arrow_schema: pa.Schema,
                rows: Callable[[pa.RecordBatch], Iterable[list]], size: int = 1000) -> DataFrame:
    """Applies ``rows`` to small slices of each Arrow batch; it returns one list per column.

    Slices keep what Python holds at a time small even where texts are very long.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                columns = rows(batch.slice(start, size))
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, arrow_schema)],
                                      schema=arrow_schema)
    return df.mapInArrow(run, schema)
