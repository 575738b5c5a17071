"""Helpers for running vectorized functions inside Spark tasks on size-bounded slices."""

import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from playtally.session import shared_folder
from playtally.sources.files import OwnedFolder, write_bytes

SLICE_BYTES = 2**19

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so workers can import it even if only the driver has it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    archive = pa.BufferOutputStream()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    # Executors added later also fetch the archive, so it must outlive scratch space cleanup.
    path = f"{OwnedFolder(spark, shared_folder(spark), 'code').path}/{_PACKAGE_DIR.name}.zip"
    write_bytes(spark, path, archive.getvalue().to_pybytes())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as one Arrow table. The caller must bound the group size."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``func`` to each pair of groups. Either group may be empty."""
    ship_package(left_df.sparkSession)
    # Re-alias the columns to avoid ambiguous keys when one side is derived from the other.
    right_df = right_df.select(*(col(name).alias(name) for name in right_df.columns))
    cogrouped = left_df.groupBy(*keys).cogroup(right_df.groupBy(*keys))
    return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)


def make_text_udf(
    func: Callable[[list[str]], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``func``, which returns one value per text, in a UDF. Nulls become empty strings."""
    ship_package(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(to_strings(texts[row_slice])) for row_slice in slices(texts)]
        )

    return arrow_udf(apply, return_type)


def slices(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Return row slices of about ``target_bytes`` each. Individual texts are never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
    offsets = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in pairwise(offsets)]


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in slices(batch["text"], target_bytes):
            yield batch[row_slice]


def to_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Convert a column to Python strings, replacing nulls with empty strings."""
    return [text or "" for text in texts.to_pylist()]


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_column(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column's flattened values and row offsets. Inverse of ``to_binary_column``."""
    combined = column.cast(pa.large_binary()).combine_chunks()
    _, offsets_buffer, data = combined.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(combined) + 1, 8 * combined.offset
    )
    return (
        np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype),
        (byte_offsets - byte_offsets[0]) // dtype.itemsize,
    )


def to_id_column(ids: np.ndarray, offsets: np.ndarray, as_bytes: bool) -> pa.Array:
    """Split ``ids`` into rows at ``offsets``, as lists or packed little-endian 32-bit integers."""
    ids = ids.astype("<i4")
    return (
        to_binary_column(ids, offsets)
        if as_bytes
        else pa.ListArray.from_arrays(offsets, ids)
    )


def id_column_type(as_bytes: bool) -> str:
    """Return the SQL type of a column built by ``to_id_column``."""
    return "binary" if as_bytes else "array<int>"


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing on any filesystem that Arrow supports."""
    file_system, path = _locate(folder)
    return file_system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _locate(folder)
    return file_system.open_input_file(f"{path}/{name}")


@cache
def _locate(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path, translating ``file:`` and ``s3a:``."""
    scheme, _, location = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{location}" if scheme == "s3a" else folder)
