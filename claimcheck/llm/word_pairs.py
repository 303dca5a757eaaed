"""How often words follow each other in a corpus, told to every chunk of its texts.

A corpus has more distinct pairs of words than any task can hold. Each chunk sends its distinct
pairs, with their counts, to the parts that the pairs' hashes fall into. A part sums them up
over all chunks and answers each chunk in the order of its pairs. So a chunk, which finds its
pairs again from its texts, gets counts of the whole corpus without the pairs themselves.

Pairs are told apart by hashes of 48 bits. The edge of a text counts as a word: it comes before the first one and after the last one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimcheck.llm.words import Words, distinct, hashes, slices, split_words

EDGE = np.uint64(1)
KEYS = 2**48


def neighbours(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word before, the word, and the pair's hash, for every word and every end of a text.

    Words are places in the vocabulary; the place after the last one is the edge.
    """
    edge = len(words.vocabulary)
    word = np.insert(words.code, np.cumsum(words.counts), edge)
    before = np.append(edge, word[:-1])
    named = np.append(hashes(words.vocabulary), EDGE)
    mixed = (named ^ (named >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    key = named[before] * np.uint64(0x9E3779B97F4A7C15) + mixed[word]
    key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return before, word, key >> np.uint64(16)


def split_slices(texts: pa.Table) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Slices of a chunk's ``texts`` with their lower-cased words. Memory freed before goes back to the system."""
    for part in slices(texts.to_batches()):
        pa.default_memory_pool().release_unused()
        yield part, split_words(part["text"], lower=True)


def distinct_pairs(texts: pa.Table) -> np.ndarray:
    """The hashes of a chunk's distinct pairs, in ascending order."""
    return distinct(np.concatenate([distinct(neighbours(words)[2]) for _, words in split_slices(texts)]))


def pack(values: np.ndarray) -> bytes:
    """Numbers of zero or more, in as few bytes each as the largest one needs, after a byte that says how many."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int64)


def count_pairs(docs: DataFrame, parts: int) -> DataFrame:
    """Count the pairs of lower-cased words in the texts of ``docs`` (``chunk``, ``text``, ``held_out``) that are not held out.

    Returns ``chunk``, ``part`` and ``pairs``, to be read by ``counts_of_chunk``.
    """
    width = KEYS // parts

    def count(table: pa.Table) -> pa.Table:
        found = []
        for part, words in split_slices(table):
            keys, place = np.unique(neighbours(words)[2], return_inverse=True)
            learned = ~part["held_out"].to_numpy(zero_copy_only=False)
            found.append((keys, np.bincount(place, np.repeat(learned, words.counts + 1))))
        keys, place = np.unique(np.concatenate([keys for keys, _ in found]), return_inverse=True)
        n = np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)
        keys = keys.astype(np.int64)
        cuts = np.searchsorted(keys, np.arange(1, parts) * width)
        steps = [pack(np.diff(k, prepend=part * width)) for part, k in enumerate(np.split(keys, cuts))]
        chunk = pa.array(np.full(parts, table["chunk"][0].as_py()), pa.int32())
        return pa.table({"chunk": chunk, "part": pa.array(range(parts), pa.int32()), "steps": steps, "n": [pack(k) for k in np.split(n, cuts)]})

    def add_up(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(steps)) for steps in table["steps"].to_pylist()]
        _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        answer = 2 * np.bincount(place, np.concatenate([unpack(n) for n in table["n"].to_pylist()])).astype(np.int64)[place]
        answer[first] += 1
        answers = np.split(answer, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"chunk": table["chunk"], "part": table["part"], "pairs": [pack(a) for a in answers]})

    blocks = docs.select("chunk", "text", "held_out").groupBy("chunk").applyInArrow(count, "chunk int, part int, steps binary, n binary")
    return blocks.groupBy("part").applyInArrow(add_up, "chunk int, part int, pairs binary")


def counts_of_chunk(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For a chunk's distinct pairs by ascending hash: the count in the corpus, and whether this chunk speaks for the pair.

    Exactly one chunk speaks for each pair, so sums over the corpus take every pair once.
    """
    answer = np.concatenate([unpack(pairs) for pairs in answers.sort_by("part")["pairs"].to_pylist()])
    return answer >> 1, answer & 1 == 1
