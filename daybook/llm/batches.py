"""Run NumPy code on Arrow batches in slices of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from daybook.filesystem import Location
from daybook.llm.text import coerce_to_text
from daybook.workspace import make_scratch_path

SLICE_BYTES = 4 << 20
# Fixed per-row overhead, so that slices of empty strings are also bounded.
_ROW_BYTES = 1024

# Byte translation tables for ``split_words``.
IDENTITY_BYTE_TABLE = bytes(range(256))
ASCII_LOWER = IDENTITY_BYTE_TABLE.lower()

_shipped_to: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to executors once per application, so it need not be installed there."""
    app_id = spark.sparkContext.applicationId
    package_dir = Path(__file__).parents[1]
    if app_id in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    path = f"{make_scratch_path(spark, 'library')}.zip"
    Location(spark, path).create(buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_to.add(app_id)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Map each Arrow batch to zero or more dicts of arrays that match ``schema``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(pa.record_batch, func(batch))

    ship_library(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_text_slices(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column slice by slice, producing one value per row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_slices(texts))

    ship_library(docs.sparkSession)
    return arrow_udf(apply, return_type)(coerce_to_text())


def compute_text_metrics(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Like ``map_text_slices``, for results small enough to return a whole batch at a time.

    A task computes all such columns of a DataFrame in one Python worker, from one copy of the
    texts, whereas each ``map_text_slices`` column needs its own worker.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_slices(texts, slice_bytes)]
        )

    ship_library(docs.sparkSession)
    return arrow_udf(apply, return_type)(coerce_to_text())


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    for row_slice in text_slices(texts, slice_bytes):
        yield texts[row_slice]
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def slice_by_budget(costs: np.ndarray, budget: int) -> list[slice]:
    """Split rows into slices that cost at most ``budget`` plus the cost of their last row."""
    slice_ids = (np.cumsum(costs, dtype=np.int64) - costs) // budget
    return find_equal_runs(slice_ids)


def find_equal_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return [
        slice(*span) for span in pairwise([0, *boundaries, len(values)]) if len(values)
    ]


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    return slice_by_budget(pc.binary_length(texts).to_numpy() + _ROW_BYTES, slice_bytes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def to_bytes(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Like ``to_lists``, but pack each list into a binary value that Spark can copy in bulk."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )


def from_bytes(packed: pa.Array, dtype: DTypeLike) -> tuple[np.ndarray, np.ndarray]:
    """Like ``from_lists``, but read non-null string or binary values as arrays of ``dtype``."""
    packed = packed.cast(pa.binary())
    itemsize = np.dtype(dtype).itemsize
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(packed) + 1, 4 * packed.offset)
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], dtype),
        np.diff(offsets) // itemsize,
    )


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


class Words(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``distinct``; ``counts`` is words per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array, byte_table: bytes = IDENTITY_BYTE_TABLE) -> Words:
    """Translate each byte with ``byte_table``, then split on ASCII whitespace."""
    texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(byte_table))
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), [None, offsets, translated])
    )
    is_word = pc.not_equal(tokens.flatten(), "")
    text_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    words = tokens.flatten().filter(is_word).dictionary_encode()
    counts = np.bincount(text_indices, minlength=len(texts))
    return Words(words.dictionary, words.indices.to_numpy(), counts)
