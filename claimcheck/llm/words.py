"""Splitting Arrow columns of text into words inside Spark tasks.

A word is a run of characters other than the six ASCII white-space characters (space,
tab, line feed, vertical tab, form feed, carriage return). Texts are handled in slices
of bounded size, so a task's memory does not follow the size of its Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8_000_000


@dataclass(frozen=True)
class Words:
    """The words of several texts, text after text.

    ``row`` and ``code`` have one entry per word: the text it stands in and its place in
    ``vocabulary``, the distinct words.
    """

    texts: int
    row: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.texts)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most`` bytes of ``column``; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def translate(texts: pa.Array, table: bytes) -> pa.Array:
    """Replace single bytes of texts without nulls by ``table``, which must leave bytes over 127 as they are."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = bytes(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]].translate(table)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data))


_SPACED = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_SPACED_LOWER = _SPACED.translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words; a null has none. ``lower`` turns A-Z into a-z first."""
    lists = pc.split_pattern(translate(pc.fill_null(texts, ""), _SPACED_LOWER if lower else _SPACED), " ")
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    flat = lists.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    if not pc.all(filled).as_py():
        flat, row = flat.filter(filled), row[filled.to_numpy(zero_copy_only=False)]
    coded = flat.dictionary_encode()
    return Words(len(texts), row, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary)


def hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    import xxhash

    return np.fromiter(map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)), np.uint64, len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct numbers among ``values``, in ascending order; on many numbers, sorting is much faster than hashing them."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]
