"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.arrays import run_offsets
from starmart.sources.filesystem import Location, TemporaryFolder
from starmart.sources.scratch import get_scratch_root

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

SLICE_BYTES = 2 << 20
SUM_BLOCK_SIZE = 512

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the application's Python workers, including on executors added later."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(
                resources.files("starmart"), "starmart"
            ):
                archive.writestr(name, source)
        target = Location(
            spark,
            f"{TemporaryFolder(spark, get_scratch_root(spark)).path}/starmart-workers.zip",
        )
        target.create_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.address())
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` via ``mapInArrow``. It must yield the input columns in ``keep``, then those in ``schema``."""
    ship_library(df.sparkSession)
    output_schema = StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(schema)]
    )
    new_types = to_arrow_schema(StructType.fromDDL(schema)).types

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            new_cols = (
                _to_arrow_array(col, dtype)
                for col, dtype in zip(columns[len(keep) :], new_types, strict=True)
            )
            yield pa.RecordBatch.from_arrays(
                [*columns[: len(keep)], *new_cols], output_schema.names
            )
        # Workers are reused across tasks, so their allocators would otherwise retain the peak memory of any task.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, output_schema)


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, dtype: pa.DataType
) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def slice_batches(
    batches: Batches, slice_bytes: int = SLICE_BYTES, column: str = "text"
) -> Batches:
    """Yield slices with about ``slice_bytes`` bytes in ``column`` to bound memory usage. Rows are never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(run_offsets(cumulative_bytes // slice_bytes)):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the ``text`` column, which must be non-null, with the columns ``func`` returns for each slice of it."""
    keep = [name for name in df.columns if name != "text"]

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, slice_bytes):
            yield [*batch.select(keep).columns, *func(batch["text"])]

    return map_partitions(df, process_partition, schema, keep)


def sum_partitions(
    df: DataFrame, func: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Return the element-wise sum of the ``size``-element arrays that ``func`` computes for each partition.

    Partial sums are reduced block by block on the executors, so the driver receives one vector regardless of the
    partition count. All-zero blocks are skipped.
    """

    def emit_blocks(batches: Batches) -> Iterator[Columns]:
        vector = func(batches).ravel()
        starts = (
            np.unique(np.flatnonzero(vector != 0) // SUM_BLOCK_SIZE) * SUM_BLOCK_SIZE
        )
        yield starts, [
            vector[start : start + SUM_BLOCK_SIZE].astype("<f8").tobytes()
            for start in starts
        ]

    def sum_blocks(batches: Batches) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, block in zip(
                batch["start"].to_pylist(), batch["block"], strict=True
            ):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    block.as_buffer(), "<f8"
                )
        yield list(sums), [block.tobytes() for block in sums.values()]

    schema = "start long, block binary"
    total = np.zeros(size)
    for start, block in map_partitions(
        map_partitions(df, emit_blocks, schema).repartition("start"), sum_blocks, schema
    ).collect():
        total[start : start + SUM_BLOCK_SIZE] = np.frombuffer(block, "<f8")
    return total
