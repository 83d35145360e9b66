"""Running Python over Arrow batches inside Spark tasks, and cutting lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


def map_batches(df: DataFrame, start: Callable[[], Callable[[dict], dict]], columns: dict[str, str]) -> DataFrame:
    """Map each batch of rows to new rows.

    ``start`` runs once per task and returns the function that is called with
    each batch, as a dict of Arrow arrays; it returns the new columns.
    ``columns`` gives their names and Spark types.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            if batch.num_rows:
                out = step(dict(zip(batch.schema.names, batch.columns)))
                arrays = [pa.array(out[name], type=TYPES[kind]) for name, kind in columns.items()]
                yield pa.RecordBatch.from_arrays(arrays, names=list(columns))

    return df.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in columns.items()))


def free_name(name: str, taken: list[str]) -> str:
    """The name, with underscores in front until no column has it; Spark ignores case."""
    while name.lower() in map(str.lower, taken):
        name = f"_{name}"
    return name


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared folder of ``spark.checkpoint.dir``.

    Lost executors then cost only a new read. Spark removes the files when
    nothing refers to the rows any more (``cleanCheckpoints``).
    """
    return df.checkpoint()
