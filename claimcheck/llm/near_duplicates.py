"""Classes of near-identical documents, by MinHash over weighted shingles.

A text is the set of its runs of ``SHINGLE`` words, each weighted by how often it occurs
times the mean inverse document frequency of its words. Two texts are near copies when the
weighted Jaccard similarity (sum of lesser weights over sum of greater ones) is at least
``SIMILARITY``.

1. Exact copies are put together; one of each goes on.
2. Improved consistent weighted sampling draws ``SAMPLES`` shingles from each text. Two texts
   draw the same one with a probability equal to their similarity.
3. Bands of ``BAND`` samples are bucket keys. In each bucket, every text is first compared with
   the least one, so a bucket of any size gives as many pairs as it has texts. Pairs
   whose samples agree often enough are verified on the full texts.
4. Buckets whose texts are not all joined by then keep all of them, the joined ones too: a text may be
   like one of these only. Every two texts not joined yet are compared in full, in blocks of
   ``BLOCK_BYTES``. Texts in buckets of more than ``MOST_BLOCKS`` blocks first get new buckets: their
   rarest shingles, up to a weight that near copies can't lack. Two near copies always share
   one of these, so nothing is lost, and steps 3 and 4 compare far fewer texts. A bucket that is
   still large is compared in full, block by block. All this only finds near copies that share a band, as in
   the buckets themselves, so the classes don't depend on how large a bucket is.
5. Classes are the connected components of the verified links.

Words are compared in lower case without punctuation around them; a text of fewer words than a
shingle is one shingle. Null and empty texts are copies of each other. Texts make the classes,
whatever their ids: a row without a ``doc_id`` is in the class of its text, whose id is missing
when no row in it has one. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck.llm.components import connected_components
from claimcheck.llm.words import hashes, slices, split_words
from claimcheck.session import join_path
from claimcheck.sizing import broadcast_if_small
from claimcheck.staging import stage

SHINGLE = 5
SIMILARITY = 0.8
SAMPLES, BAND = 48, 3
#: Pairs whose samples agree less often are far below ``SIMILARITY``: over four standard deviations.
LEAST_AGREEMENT = 0.55
BLOCK_BYTES, MOST_BLOCKS = 1_000_000, 8
#: What a text counts for in a block besides its bytes.
TEXT_BYTES = 1_000
#: Blocks are dealt to tasks in groups of about so many bytes.
GROUP_BYTES = 4_000_000
#: Fewer pairs are not worth a task of their own.
TASK_PAIRS = 500
FREQUENCY_BITS = 18
SHINGLE_BITS = 20
PUNCTUATION = ".,;:!?\"'`()[]{}<>|*#$%&-_/\\"
_SLICE = 2_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """The text number and the hash of every word."""
    words = split_words(texts, lower=True)
    of_word = hashes(pc.utf8_trim(words.vocabulary, characters=PUNCTUATION))
    return words.row, of_word[words.code], words.texts


def weighted_shingles(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text in text order: text number, hash and weight. An empty text has one."""
    row, word, n = _words(texts)
    ends = np.searchsorted(row, np.arange(n), side="right")
    starts = np.searchsorted(row, np.arange(n))
    shingle, rarity, size = np.zeros(len(row), np.uint64), np.zeros(len(row)), np.zeros(len(row))
    word_idf = idf[word >> np.uint64(64 - FREQUENCY_BITS)]
    for k in range(min(SHINGLE, len(row))):
        inside = row[: len(row) - k] == row[k:]
        factor = _mix(np.array([k + 1], np.uint64))[0] | np.uint64(1)
        shingle[: len(row) - k] += np.where(inside, word[k:] * factor, 0)
        rarity[: len(row) - k] += np.where(inside, word_idf[k:], 0)
        size[: len(row) - k] += inside
    first = np.zeros(len(row), bool)
    first[starts[ends > starts]] = True
    whole = (size == SHINGLE) | first & ((ends - starts)[row] < SHINGLE)
    row, shingle, rarity = row[whole], _mix(shingle[whole]), rarity[whole] / size[whole]
    empty = np.flatnonzero(ends == starts)
    at = np.searchsorted(row, empty)
    row, shingle, rarity = np.insert(row, at, empty), np.insert(shingle, at, 1), np.insert(rarity, at, 1.0)
    code, _ = pd.factorize(_mix(shingle ^ _mix(row.astype(np.uint64))))
    _, one = np.unique(code, return_index=True)
    return row[one], shingle[one], np.bincount(code) * rarity[one]


class Sampler:
    """Improved consistent weighted sampling.

    A shingle's random numbers for each sample are looked up by its hash in tables of 65,536
    draws. Samples depend on nothing but the shingles and their weights.
    """

    def __init__(self, samples: int = SAMPLES, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(2**63, size=samples, dtype=np.uint64) | np.uint64(1)
        self.step = rng.gamma(2, size=2**16).astype(np.float32)
        self.shift = rng.random(2**16, dtype=np.float32)
        self.log_c = np.log(rng.gamma(2, size=2**16)).astype(np.float32)

    def draw(self, row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
        """One row of samples for each text; every text has a shingle."""
        starts = np.searchsorted(row, np.arange(texts))
        log_weight = np.log(weight).astype(np.float32)
        out = np.zeros((texts, len(self.factors)), np.int32)
        for k, factor in enumerate(self.factors):
            place = (shingle * factor) >> np.uint64(48)
            step, shift = self.step[place], self.shift[place]
            level = np.floor(log_weight / step + shift)
            value = self.log_c[place] - step * (level - shift + 1)
            hit = np.flatnonzero(value == np.minimum.reduceat(value, starts)[row])
            hit = hit[np.lexsort((shingle[hit], row[hit]))]
            hit = hit[np.searchsorted(row[hit], np.arange(texts))]
            drawn = _mix(shingle[hit] ^ _mix(level[hit].astype(np.int64).view(np.uint64) + np.uint64(k)))
            out[:, k] = (drawn >> np.uint64(32)).astype(np.uint32).view(np.int32)
        return out


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of words, by the first ``FREQUENCY_BITS`` bits of their hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(2**FREQUENCY_BITS, np.int64)
        for part in slices(batches):
            row, word, _ = _words(part.column("text"))
            place = (word >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)
            found += np.bincount(pd.unique(row * 2**FREQUENCY_BITS + place) % 2**FREQUENCY_BITS, minlength=len(found))
        used = np.flatnonzero(found)
        yield pa.record_batch({"place": used, "documents": found[used]})

    counts = docs.select("text").mapInArrow(count, "place long, documents long").groupBy("place").agg(F.sum("documents").alias("documents")).toPandas()
    frequency = np.zeros(2**FREQUENCY_BITS)
    frequency[counts["place"]] = counts["documents"]
    return 1 + np.log((docs.count() + 1) / (frequency + 1))


def rarest_shingles(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """``doc`` and ``bucket`` (a shingle's hash) for the rarest shingles of each row of ``docs`` (``doc``, ``text``).

    Shingles have one order for all texts, rare ones first. Near copies have at least ``SIMILARITY`` of
    each one's weight in common, so their first common shingle comes before more than the rest of the weight has passed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(2**SHINGLE_BITS, np.int64)
        for part in slices(batches, most=_SLICE):
            _, shingle, _ = weighted_shingles(part.column("text"), idf)
            found += np.bincount((shingle >> np.uint64(64 - SHINGLE_BITS)).astype(np.int64), minlength=len(found))
        used = np.flatnonzero(found)
        yield pa.record_batch({"place": used, "texts": found[used]})

    counts = docs.select("text").mapInArrow(count, "place long, texts long").groupBy("place").agg(F.sum("texts").alias("texts")).toPandas()
    frequency = np.zeros(2**SHINGLE_BITS, np.int64)
    frequency[counts["place"]] = counts["texts"]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, most=_SLICE):
            row, shingle, weight = weighted_shingles(part.column("text"), idf)
            order = np.lexsort((shingle, frequency[shingle >> np.uint64(64 - SHINGLE_BITS)], row))
            row, shingle, weight = row[order], shingle[order], weight[order]
            total = np.bincount(row, weight, part.num_rows)
            before = np.cumsum(weight) - weight - (np.cumsum(total) - total)[row]
            # The small addition makes up for rounding.
            rare = before <= (1 - SIMILARITY) * total[row] + 1e-6
            yield pa.record_batch([part.column("doc").take(pa.array(row[rare])), pa.array(shingle[rare].view(np.int64))], ["doc", "bucket"])

    return docs.select("doc", "text").mapInArrow(pick, f"doc {docs.schema['doc'].dataType.simpleString()}, bucket long")


def draw_samples(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """``doc``, its ``samples`` and the ``bytes`` of its text for each row of ``docs`` (``doc``, ``text``)."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler()
        for part in slices(batches, most=_SLICE):
            samples = sampler.draw(*weighted_shingles(part.column("text"), idf), part.num_rows)
            ends = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * SAMPLES)
            yield pa.record_batch([part.column("doc"), pa.ListArray.from_arrays(ends, pa.array(samples.ravel())), pc.binary_length(part.column("text")).cast(pa.int64())], ["doc", "samples", "bytes"])

    return docs.select("doc", "text").mapInArrow(draw, f"doc {docs.schema['doc'].dataType.simpleString()}, samples array<int>, bytes long")


def similarities(pairs: DataFrame, idf: np.ndarray) -> DataFrame:
    """``a``, ``b`` and their weighted Jaccard ``similarity``, from ``pairs`` (``a``, ``b``, ``text_a``, ``text_b``)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for half in slices(batches, "text_a", _SLICE):
            for part in slices([half], "text_b", _SLICE):
                sides = [pd.DataFrame(dict(zip(("row", "shingle", "weight"), weighted_shingles(part.column(c), idf), strict=True))) for c in ("text_a", "text_b")]
                total = sum(np.bincount(side["row"], side["weight"], part.num_rows) for side in sides)
                both = sides[0].merge(sides[1], on=["row", "shingle"])
                common = np.bincount(both["row"], np.minimum(both["weight_x"], both["weight_y"]), part.num_rows)
                yield pa.record_batch([part.column("a"), part.column("b"), pa.array(common / (total - common))], ["a", "b", "similarity"])

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}, similarity double")


def _bands(samples: Column) -> Column:
    """The keys of the buckets that a text with these samples is in."""
    return F.array(*(F.xxhash64(F.lit(k), *(F.get(samples, F.lit(k + j)) for j in range(BAND))) for k in range(0, SAMPLES, BAND)))


def _agreement(a: Column, b: Column) -> Column:
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / SAMPLES


def _in_fewer_tasks(df: DataFrame, pairs: int) -> DataFrame:
    """``df`` without more partitions than ``pairs`` rows are worth."""
    return df.coalesce(pairs // TASK_PAIRS + 1)


def _verified(pairs: DataFrame, samples: DataFrame, docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose texts are near copies and share a band."""
    side = lambda df, column, name: df.select(F.col("doc").alias(name), F.col(column).alias(f"{column}_{name}"))
    n = pairs.count()
    pairs = pairs.join(side(samples, "samples", "a"), "a").join(side(samples, "samples", "b"), "b")
    a, b = F.col("samples_a"), F.col("samples_b")
    pairs = pairs.where((_agreement(a, b) >= LEAST_AGREEMENT) & F.arrays_overlap(_bands(a), _bands(b))).select("a", "b")
    pairs = stage(_in_fewer_tasks(pairs, n), "near-pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    texts = stage(docs.join(broadcast_if_small(involved), "doc", "left_semi"), "near-texts")
    pairs = pairs.join(side(texts, "text", "a"), "a").join(side(texts, "text", "b"), "b")
    return stage(similarities(_in_fewer_tasks(pairs, n), idf).where(F.col("similarity") >= SIMILARITY).select("a", "b"), "near-links")


def _links_in_buckets(bucket: np.ndarray, block: np.ndarray, component: np.ndarray, bands: np.ndarray, texts: pa.Array, idf: np.ndarray) -> list[tuple[int, int]]:
    """Links (as row numbers) that join all near copies within each bucket; rows are in the order of ``bucket``.

    Only texts that have one of their ``bands`` (a row of keys each) in common are linked.
    Where a bucket has two blocks, only texts of different ones are compared. Texts that are
    in one component, from the start or by a link found here, need no link.
    """
    row, shingle, weight = weighted_shingles(texts, idf)
    code, names = pd.factorize(shingle)
    total = np.bincount(row, weight, len(bucket))
    first = np.searchsorted(row, np.arange(len(bucket) + 1))
    own, links = np.zeros(len(names)), []
    edges = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1, append=bucket[-1] + 1))
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        joined, sizes = np.unique(component[start:end], return_inverse=True, return_counts=True)[1:]
        side = block[start:end]
        two_blocks = side.min() < side.max()
        inside = slice(first[start], first[end])
        starts = first[start:end] - first[start]
        for k in np.flatnonzero(joined != sizes.argmax()):
            wanted = (joined != joined[k]) & ((side != side[k]) | (not two_blocks))
            wanted[wanted] = (bands[start:end][wanted] == bands[start + k]).any(1)
            if not wanted.any():
                continue
            mine = slice(first[start + k], first[start + k + 1])
            own[code[mine]] = weight[mine]
            common = np.add.reduceat(np.minimum(weight[inside], own[code[inside]]), starts)
            own[code[mine]] = 0
            near = np.flatnonzero(wanted & (common >= SIMILARITY * (total[start:end] + total[start + k] - common)))
            near = near[np.unique(joined[near], return_index=True)[1]]
            links += [(start + k, start + other) for other in near]
            joined[np.isin(joined, joined[near])] = joined[k]
    return links


def _compared_in_full(members: DataFrame, samples: DataFrame, docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """Links ``a``, ``b`` that join all near copies in each bucket of ``members`` (``bucket``, ``doc``, ``component``, ``blocks``)."""
    mine = F.pmod(F.xxhash64("doc", F.lit(7)), F.col("blocks")).cast("int")
    members = members.withColumn("block", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
    bucket = F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
    involved = broadcast_if_small(members.select("doc").distinct())
    texts = stage(docs.join(involved, "doc", "left_semi").withColumn("bytes", F.octet_length("text")), "bucket-texts")
    bands = samples.join(involved, "doc", "left_semi").select("doc", _bands(F.col("samples")).alias("bands"))
    members = stage(members.select("doc", "component", "block", bucket.alias("bucket")), "bucket-blocks")
    in_all = members.join(texts.select("doc", "bytes"), "doc").agg(F.sum("bytes")).first()[0] or 0
    group = F.pmod(F.xxhash64("bucket", F.lit(8)), F.lit(in_all // GROUP_BYTES + 1))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("bucket").combine_chunks()
        component = pd.factorize(table["component"].to_pandas())[0]
        bucket = pd.factorize(table["bucket"].to_numpy())[0]
        bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        links = _links_in_buckets(bucket, table["block"].to_numpy(), component, bands, table["text"].combine_chunks(), idf)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table([table["doc"].take(pa.array(a)), table["doc"].take(pa.array(b))], ["a", "b"])

    kind = docs.schema["doc"].dataType.simpleString()
    rows = members.join(bands, "doc").join(texts.drop("bytes"), "doc")
    rows = rows.select(group.alias("group"), "bucket", "block", "component", "bands", "doc", "text")
    return stage(rows.groupBy("group").applyInArrow(compare, f"a {kind}, b {kind}"), "near-links")


def near_classes(docs: DataFrame) -> DataFrame:
    """``node`` and ``component`` (as ``connected_components`` gives them) of all near copies among ``docs`` (``doc``, ``text``), whose texts differ."""
    idf = inverse_frequencies(docs)
    samples = stage(draw_samples(docs, idf), "minhash-samples")
    buckets = samples.select("doc", "bytes", F.explode(_bands(F.col("samples"))).alias("bucket"))
    classes = None
    for rarest in (False, True):
        shared = buckets.groupBy("bucket").agg(F.min("doc").alias("least"), F.max("doc").alias("most"), F.sum(F.col("bytes") + TEXT_BYTES).alias("size")).where("least < most")
        members = stage(buckets.join(shared.drop("most"), "bucket"), "bucket-members")
        pairs = stage(members.where("doc > least").select(F.col("doc").alias("a"), F.col("least").alias("b")).distinct(), "bucket-pairs")
        classes = _joined(classes, _verified(pairs, samples, docs, idf))

        members = members.join(broadcast_if_small(classes), F.col("doc") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc"))
        apart = members.groupBy("bucket").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c < d").select("bucket")
        members = members.join(apart, "bucket", "left_semi").withColumn("blocks", F.ceil(F.col("size") / BLOCK_BYTES))
        members = stage(members.select("bucket", "doc", "bytes", "component", "blocks"), "members-apart")
        whole = F.lit(True) if rarest else F.col("blocks") <= MOST_BLOCKS
        classes = _joined(classes, _compared_in_full(members.where(whole), samples, docs, idf))
        large = members.where(~whole)
        if rarest or large.isEmpty():
            break
        texts = stage(docs.join(broadcast_if_small(large.select("doc").distinct()), "doc", "left_semi"), "texts-apart")
        sizes = texts.select("doc", F.octet_length("text").cast("long").alias("bytes"))
        buckets = stage(rarest_shingles(texts, idf), "rarest-shingles").join(sizes, "doc").select("doc", "bytes", "bucket")
    return classes


def _joined(classes: DataFrame | None, links: DataFrame) -> DataFrame:
    """``classes`` (``node``, ``component``) after adding ``links`` (``a``, ``b``)."""
    if classes is not None:
        if links.isEmpty():
            return classes
        links = links.unionByName(classes.select(F.col("node").alias("a"), F.col("component").alias("b")))
    return connected_components(links)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with two hashes of the text, which copies share, and a ``_key`` that rows with the same ``doc_id`` and text share."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"_k1": F.xxhash64(text), "_k2": F.xxhash64(F.lit(1), text), "_key": F.xxhash64(F.isnull("doc_id"), "doc_id", text)})


def _one_row_each(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``key`` of ``wanted``, which has the number of ``rows`` with it."""
    rows = _keyed(docs)
    of = lambda keys: rows.join(broadcast_if_small(keys.select(F.col("key").alias("_key"))), "_key", "left_semi")
    found, repeated = of(wanted.where("rows = 1")), wanted.where("rows > 1")
    if not repeated.isEmpty():
        found = found.unionByName(of(repeated).dropDuplicates(["_key"]))
    return found


def _classes_of_texts(docs: DataFrame) -> DataFrame:
    """For each distinct text its hashes ``_k1`` and ``_k2``, the ``first`` row with it and the ``first_of_class``.

    Both are structs of ``missing`` (no ``doc_id``), ``doc_id``, ``key`` and ``rows``.
    """
    rows = _keyed(docs.select("doc_id", "text")).groupBy("_k1", "_k2", "_key", "doc_id").agg(F.count("*").alias("rows"))
    first = F.struct(F.isnull("doc_id").alias("missing"), "doc_id", F.col("_key").alias("key"), "rows")
    texts = stage(rows.groupBy("_k1", "_k2").agg(F.min(first).alias("first")), "exact-copies")
    once = _one_row_each(docs.select("doc_id", "text"), texts.select("first.*"))
    classes = near_classes(once.select(F.col("_key").alias("doc"), F.coalesce("text", F.lit("")).alias("text")))
    texts = texts.join(broadcast_if_small(classes), F.col("first.key") == F.col("node"), "left").withColumn("component", F.coalesce("component", "first.key"))
    firsts = texts.groupBy("component").agg(F.min("first").alias("first_of_class"))
    return stage(texts.join(firsts, "component").select("_k1", "_k2", "first", "first_of_class"), "text-classes")


def classify(docs: DataFrame) -> DataFrame:
    """The class of each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``class_id`` (the least ``doc_id`` in it) and ``copy_of`` (the least with the same text)."""
    texts = _classes_of_texts(docs).select("_k1", "_k2", F.col("first_of_class.doc_id").alias("class_id"), F.col("first.doc_id").alias("copy_of"))
    return _keyed(docs.select("doc_id", "text")).join(texts, ["_k1", "_k2"], "left").select("doc_id", "class_id", "copy_of")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs``, with all columns, for each class: one with the least ``doc_id``, a missing one last.

    Of rows with the same ``doc_id`` and text, any one is kept; other texts with that ``doc_id`` are judged on their own.
    """
    return _one_row_each(docs, _classes_of_texts(docs).select("first_of_class.*").distinct()).select(*docs.columns)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify all documents."""
    return classify(spark.read.parquet(join_path(folder, "documents.parquet")))
