"""Numpy views of Arrow text columns.

The text operators work on the UTF-8 bytes of many documents at once. These
helpers give them the bytes without a copy per document, cut the bytes into
words, and bound how much text one numpy pass holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources.tables import table_path

#: Bytes of text that one numpy pass works on; a longer document is a pass of its own.
PASS_BYTES = 1 << 20

#: The same where every byte gets hashes of its own, which take up to 100 times its space meanwhile.
HASHED_BYTES = 1 << 18

#: Bytes that separate words where words are runs without white space: space, \t, \n, \v, \f, \r.
WHITE_SPACE = b" \t\n\v\f\r"

#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The chosen columns of the ``documents`` table."""
    return spark.read.parquet(table_path(data_dir, "documents")).select(*columns)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and the offsets between them. Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[edges[0] : edges[-1]], edges - edges[0]


def passes(texts: pa.Array, limit: int = PASS_BYTES) -> Iterator[pa.Array]:
    """Cuts a column into runs of documents of at most ``limit`` bytes, or of one document."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(texts):
        before = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(first, last - first)
        first = last


def by_pass(work: Callable[[pa.Array], pa.Array], kind: pa.DataType) -> Callable[[pa.Array], pa.Array]:
    """``work`` over a column of any size, one pass of documents at a time."""

    def over(texts: pa.Array) -> pa.Array:
        parts = [work(part).cast(kind) for part in passes(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return over


def word_bounds(is_word: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of word bytes; no run crosses a document's edge."""
    starts, ends = is_word.copy(), is_word.copy()
    starts[1:] &= ~is_word[:-1]
    ends[:-1] &= ~is_word[1:]
    inner = edges[(edges > 0) & (edges < len(is_word))]
    starts[inner] = is_word[inner]
    ends[inner - 1] = is_word[inner - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_array(data: np.ndarray, is_word: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words between the bounds as an Arrow array of bytes."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[is_word]))])


def lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column whose rows hold ``counts`` values each, in order."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)


def columns(df: DataFrame) -> list[Column]:
    """All columns, whatever characters their names hold."""
    return [F.col(f"`{name}`") for name in df.columns]


def replace_columns(df: DataFrame, found: str, *names: str) -> DataFrame:
    """Turns the fields of the struct ``found`` into columns; a column of the
    same name, whatever its case, gives way."""
    taken = {name.lower() for name in (found, *names)}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *(F.col(f"{found}.{name}").alias(name) for name in names))
