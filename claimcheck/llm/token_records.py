"""Token ids in length-delimited binary records, with an offset index for shuffled reads.

``write_token_records`` encodes documents with a ``tokenizers`` vocabulary and writes one
record per document, in ascending order of ``doc_id``, into shard files ``part-00000...``.
A record is

====================  ======================================================
8 bytes               length of the body, little endian
4 bytes               masked checksum of these 8 bytes
body                  ``doc_id`` (8 bytes), flags (1 byte), the token ids
4 bytes               masked checksum of the body
1 byte                a line feed
====================  ======================================================

Flag 1 marks a missing ``doc_id``, flag 2 ids of four bytes; other ids take two. Checksums
are CRC-32, rotated and shifted so that a checksum of data that holds checksums stays
useful. The files are written by Spark's text sink and read by its binary source, so they
can lie in any store that Spark reaches.

A null text counts as empty and an empty one gives a record with only the end id. Rows
that share a ``doc_id`` each get a record, ordered by text. Extra columns are ignored. An
empty table gives no records.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcheck.llm.words import hashes, slices
from claimcheck.session import fresh_folder, join_path

SHARD_BYTES = 16_000_000
ENCODED_BYTES = 2_000_000
MOST_UNITS = 1_000_000
#: How byte-level vocabularies write a space.
SPACE = "\u0120"
_HEAD = struct.Struct("<QI")
_BODY = struct.Struct("<qB")
_NO_ID, _WIDE = 1, 2
INDEX = "shard int, doc_id long, offset long, length long, first_token long, n_tokens long, ids_crc32 long"


def masked(checksum: int) -> int:
    """The checksum rotated by 15 bits plus a constant."""
    return (((checksum >> 15) | (checksum << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray, wide: bool) -> bytes:
    """A document's record, without the closing line feed, which the text sink adds."""
    flags = _NO_ID * (doc_id is None) | _WIDE * wide
    body = _BODY.pack(doc_id or 0, flags) + ids.astype("<u4" if wide else "<u2").tobytes()
    length = struct.pack("<Q", len(body))
    return length + struct.pack("<I", masked(zlib.crc32(length))) + body + struct.pack("<I", masked(zlib.crc32(body)))


def read_record(data: bytes | memoryview, offset: int = 0) -> tuple[int | None, np.ndarray, int]:
    """The record at ``offset``: its ``doc_id``, its ids and the offset after it. Raises ``ValueError`` when damaged."""
    length, check = _HEAD.unpack_from(data, offset)
    if check != masked(zlib.crc32(data[offset : offset + 8])):
        raise ValueError(f"damaged record length at offset {offset}")
    start, end = offset + _HEAD.size, offset + _HEAD.size + length
    body = data[start:end]
    if struct.unpack_from("<I", data, end)[0] != masked(zlib.crc32(body)):
        raise ValueError(f"damaged record at offset {offset}")
    doc_id, flags = _BODY.unpack_from(body)
    ids = np.frombuffer(body, "<u4" if flags & _WIDE else "<u2", offset=_BODY.size)
    return None if flags & _NO_ID else doc_id, ids, end + 5


@dataclass(frozen=True)
class Ragged:
    """Rows of different ``sizes``, one after the other in ``flat``."""

    flat: np.ndarray
    sizes: np.ndarray

    def followed_by(self, other: Ragged) -> Ragged:
        return Ragged(np.concatenate([self.flat, other.flat]), np.concatenate([self.sizes, other.sizes]))

    def take(self, rows: np.ndarray) -> Ragged:
        starts, sizes = np.cumsum(self.sizes) - self.sizes, self.sizes[rows]
        return Ragged(self.flat[np.arange(sizes.sum()) + np.repeat(starts[rows] - np.cumsum(sizes) + sizes, sizes)], sizes)

    def split(self) -> list[np.ndarray]:
        return np.split(self.flat, np.cumsum(self.sizes)[:-1]) if len(self.sizes) else []


class UnitEncoder:
    """Encodes texts by their units, each distinct unit once; a unit starts at a space.

    The vocabulary's own splitting rule always starts a new piece at a space between two
    other characters, so a text's ids are those of its units in a row. Texts with a space
    next to another one, or between other white space, are encoded whole. Units are
    remembered between calls, in flat arrays; beyond ``MOST_UNITS``, the half met most often stays.
    They are found again by the hashes in ``keys``, which are sorted, and then compared.
    """

    WHITE = r"^$|[\s\v\x{85}\p{Z}]"
    ODD = r"  |[\s\v\x{85}\p{Z}] [\s\v\x{85}\p{Z}]"

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.wide = self.tokenizer.get_vocab_size() > 65536
        self.kind = np.dtype("u4" if self.wide else "u2")
        self.opening = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opening[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True
        self.units = pa.array([], pa.large_string())
        self.keys, self.place_of_key = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.times = np.zeros(0, np.int32)
        self.ids = Ragged(np.zeros(0, self.kind), np.zeros(0, np.int64))

    def _encode_whole(self, texts: list[str]) -> Ragged:
        flat, sizes = [np.zeros(0, self.kind)], [np.zeros(0, np.int64)]
        for at in range(0, len(texts), 10_000):
            ids = [got.ids for got in self.tokenizer.encode_batch_fast(texts[at : at + 10_000], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            flat.append(np.fromiter(chain.from_iterable(ids), self.kind, sizes[-1].sum()))
        return Ragged(np.concatenate(flat), np.concatenate(sizes))

    def _encode_new(self, units: pa.Array) -> Ragged:
        """The ids of units, each with a space before it.

        Many units are encoded as one text. Units without white space have one space, so each id that
        begins with a space begins a unit.
        """
        spaced = pc.match_substring_regex(units, self.WHITE)
        if pc.any(spaced).as_py():
            odd = spaced.to_numpy(zero_copy_only=False)
            both = self._encode_new(units.filter(pc.invert(spaced))).followed_by(self._encode_whole([" " + unit for unit in units.filter(spaced).to_pylist()]))
            return both.take(np.argsort(np.argsort(odd, kind="stable")))
        names = units.to_numpy(zero_copy_only=False)
        ids = self._encode_whole([" " + " ".join(names[at : at + 1_000]) for at in range(0, len(names), 1_000)]).flat
        starts = np.flatnonzero(self.opening[ids])
        if len(starts) != len(names):
            return self._encode_whole([" " + unit for unit in names])
        return Ragged(ids, np.diff(starts, append=len(ids)))

    def _find(self, units: pa.Array, keys: np.ndarray) -> np.ndarray:
        """The place of each unit among those remembered, or -1."""
        if not len(self.keys):
            return np.full(len(units), -1)
        place = self.place_of_key[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)].astype(np.int64)
        same = pc.equal(self.units.take(pa.array(place)), units).to_numpy(zero_copy_only=False)
        return np.where(same, place, -1)

    def _remember(self, units: pa.Array, keys: np.ndarray, ids: Ragged) -> None:
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.place_of_key = np.insert(self.place_of_key, at, len(self.units) + order)
        self.keys = np.insert(self.keys, at, keys[order])
        self.units = pa.concat_arrays([self.units, units])
        self.times = np.append(self.times, np.zeros(len(units), np.int32))
        self.ids = self.ids.followed_by(ids)

    def _forget_rare(self) -> None:
        """Keep the half of ``MOST_UNITS`` that was met most often."""
        often = np.sort(np.argsort(-self.times, kind="stable")[: MOST_UNITS // 2])
        place = np.full(len(self.units), -1, np.int32)
        place[often] = np.arange(len(often))
        kept = place[self.place_of_key]
        self.keys, self.place_of_key = self.keys[kept >= 0], kept[kept >= 0]
        self.units, self.times, self.ids = self.units.take(pa.array(often)), self.times[often], self.ids.take(often)

    def _encode_units(self, units: pa.Array) -> Ragged:
        """The ids of distinct units, each with a space before it."""
        keys = hashes(units)
        place = self._find(units, keys)
        new = place < 0
        place[new] = len(self.units) + np.arange(new.sum())
        unknown = units.filter(pa.array(new))
        self._remember(unknown, keys[new], self._encode_new(unknown))
        self.times[place] += 1
        found = self.ids.take(place)
        if len(self.units) > MOST_UNITS:
            self._forget_rare()
        return found

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = pc.match_substring_regex(texts, self.ODD)
        whole = iter(self._encode_whole(texts.filter(odd).to_pylist()).split())
        plain = iter(self._encode_by_units(texts.filter(pc.invert(odd))))
        return [next(whole if is_odd else plain) for is_odd in odd.to_pylist()]

    def _encode_by_units(self, texts: pa.Array) -> list[np.ndarray]:
        if not len(texts):
            return []
        lists = pc.split_pattern(texts, " ")
        ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        starts, units = np.append(0, ends[:-1]), lists.flatten()
        coded = units.dictionary_encode()
        code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        # The first unit of a text has no space before it.
        code[starts] = len(coded.dictionary) + np.arange(len(starts))
        ids = self._encode_units(coded.dictionary).followed_by(self._encode_whole(units.take(pa.array(starts)).to_pylist())).take(code)
        return np.split(ids.flat, np.cumsum(ids.sizes)[ends[:-1] - 1])


@lru_cache(maxsize=1)
def task_encoder(tokenizer_file: str) -> UnitEncoder:
    """The encoder of this Python worker; its tasks share what it remembers."""
    return UnitEncoder(tokenizer_file)


def encode_records(batches: Iterable[pa.RecordBatch], encoder: UnitEncoder, end_id: int) -> Iterator[pa.RecordBatch]:
    """The records of ``batches`` (``doc_id``, ``text``), encoded in slices of ``ENCODED_BYTES`` of text.

    Memory that a slice, or an earlier task of this worker, has freed goes back to the system first.
    """
    for part in slices(batches, most=ENCODED_BYTES):
        pa.default_memory_pool().release_unused()
        rows = zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text")), strict=True)
        frames = [frame(doc_id, np.append(ids, np.array(end_id, ids.dtype)), encoder.wide) for doc_id, ids in rows]
        yield pa.record_batch({"record": pa.array(frames, pa.binary())})


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write their records into ``folder``.

    Each document's ids end with ``end_id``. Documents are dealt to shards by ranges of
    ``doc_id``, about ``SHARD_BYTES`` of text each.
    """
    docs = docs.select("doc_id", "text")
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_records(batches, task_encoder(tokenizer_file), end_id)

    (
        docs.repartitionByRange(1 + text_bytes // SHARD_BYTES, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", "\n")
        .text(folder)
    )


def scan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record in ``folder``, check it, and return its place and a checksum of its ids.

    ``offset`` and ``length`` say where the record lies in its shard; ``first_token`` counts
    the ids before it in the shard; ``ids_crc32`` is the CRC-32 of the ids as four-byte
    little-endian numbers.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker that encoded before gives back what it remembered.
        task_encoder.cache_clear()
        pa.default_memory_pool().release_unused()
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content"), strict=True):
                data, offset, before, rows = memoryview(content.as_buffer()), 0, 0, []
                while offset < len(data):
                    doc_id, ids, after = read_record(data, offset)
                    rows.append((shard, doc_id, offset, after - offset, before, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    offset, before = after, before + len(ids)
                if rows:
                    columns = [pa.array(c, pa.int32() if k == 0 else pa.int64()) for k, c in enumerate(zip(*rows, strict=True))]
                    yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in INDEX.split(", ")])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    shard = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int").alias("shard")
    return files.select(shard, "content").mapInArrow(scan, INDEX)


def write_offset_index(spark: SparkSession, folder: str, index_folder: str) -> DataFrame:
    """Scan the records in ``folder`` once and write their index as Parquet into ``index_folder``."""
    scan_records(spark, folder).write.parquet(index_folder)
    return spark.read.schema(INDEX).parquet(index_folder)


def with_global_starts(index: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all records before: those of earlier shards plus ``first_token``."""
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("shard_tokens").over(earlier), F.lit(0)).alias("before"))
    return index.join(F.broadcast(shards), "shard").withColumn("start", F.col("before") + F.col("first_token")).drop("before")


def write_and_index(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` as token records under the shared state folder and return the index, with global starts.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "token-records")
    write_token_records(docs, join_path(folder, "records"), tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return with_global_starts(write_offset_index(spark, join_path(folder, "records"), join_path(folder, "index")))


def token_records_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records and return one row per document, read back from the files."""
    index = write_and_index(spark.read.parquet(join_path(folder, "documents.parquet")))
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "shard", "offset", "length")
