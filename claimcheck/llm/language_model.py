"""A hierarchical Pitman-Yor language model of a corpus, and every text's probability under it.

Words are customers of one restaurant, dishes are the distinct words. A new table's dish is
drawn alike from the known words and one place for all unknown ones, or, with probability
``SPELLED``, from a spelling model: a word is spelled byte by byte, each byte drawn in the
restaurant of the three bytes before it. A context's parent is the context without its first byte, so
contexts with equal ends share parents; the last parent draws any byte alike. New words thus
get a sensible probability, and frequent ones their own.

Each word has a restaurant for the words that follow it in the corpus, and so has the beginning of a
text. Their parent is the restaurant of words. Customers of one dish there sit at as many tables as a
restaurant of this discount has for them on average, about ``n ** PAIR_DISCOUNT``; each table sends a
customer to the parent.

Each text has a restaurant of its own, below those of the corpus. It is empty when the text
begins; every token is predicted from those before it, and a word's first token in the text
opens its table there. So the model takes up a text's language and subject as it reads.

Seatings of words are sampled by Gibbs sweeps that take out all customers of a dish and seat them again,
given all others. Each new table sends a customer to the parent. Predictive probabilities
are averaged over several sampled seatings.

The corpus's words grow with it and stay in Spark: texts are counted in chunks of about
``CHUNK_BYTES``, each chunk's distinct words are summed up over all chunks, and come back to the
chunk with their probabilities. Pairs of words are counted likewise. The spelling model is bounded: contexts tell ``CLASSES`` classes of
bytes apart, so it has at most ``CLASSES ** 3 * 257`` cells.

Words are runs of non-white-space characters, with A-Z in lower case. Each text ends with an
end token, which is counted as the empty word. A null text counts as empty. Repeated rows get
equal scores. Extra columns are ignored. Without any training text, words get their spelling
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck.llm.folds import held_out
from claimcheck.llm.word_pairs import count_pairs, counts_of_chunk, distinct_pairs, neighbours, split_slices
from claimcheck.llm.words import Words
from claimcheck.session import join_path
from claimcheck.staging import stage

CHUNK_BYTES = 24_000_000
FOLDS = 10
CLASSES, START, DISHES = 32, 31, 257
CONCENTRATION = 10.0
SPELLED = 0.1
PAIR_DISCOUNT, PAIR_CONCENTRATION = 0.8, 5.0
TEXT_DISCOUNT, TEXT_CONCENTRATION = 0.9, 300.0
SPELLING_DISCOUNT, SPELLING_CONCENTRATION = 0.5, 5.0


def _byte_classes() -> np.ndarray:
    """Letters have a class each; digits, other ASCII, and three kinds of byte of longer characters share one."""
    classes = np.full(256, 27)
    classes[ord("a") : ord("z") + 1] = np.arange(26)
    classes[ord("0") : ord("9") + 1] = 26
    classes[0xC0:], classes[0x80:0xA0], classes[0xA0:0xC0] = 28, 29, 30
    return classes


def spell(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The cells (context and byte) that spell each word with its end, in a row, and where each word starts."""
    words = pa.concat_arrays([words.cast(pa.large_string())])
    offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, words.offset * 8)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    starts = offsets[:-1] - offsets[0] + np.arange(len(words))
    ends = offsets[1:] - offsets[0] + np.arange(len(words))
    byte = np.full(len(data) + len(words), DISHES - 1)
    inner = np.ones(len(byte), bool)
    inner[ends] = False
    byte[inner] = data
    kind = np.append(_byte_classes(), START)[byte]
    place = np.arange(len(byte)) - np.repeat(starts, ends - starts + 1)
    context = np.zeros(len(byte), np.int64)
    for back in (3, 2, 1):
        before = np.full(len(byte), START)
        before[back:] = np.where(place[back:] >= back, kind[:-back], START)
        context = context * CLASSES + before
    return context * DISHES + byte, starts


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator, one_by_one: int = 40) -> np.ndarray:
    """Seat the customers of each dish anew and return its number of tables.

    ``pull`` is the weight of a new table with this dish: concentration plus discounted tables,
    times the parent's probability. The first customers are seated one by one. For the
    others, the number of new tables is drawn at once, from the Poisson distribution that the
    sum of such rare events follows.
    """
    tables = np.minimum(customers, 1).astype(float)
    for seated in range(1, one_by_one):
        open_ = np.flatnonzero(customers > seated)
        if not len(open_):
            return tables
        p = pull[open_] / (pull[open_] + seated - discount * tables[open_])
        tables[open_] += rng.random(len(open_)) < p
    rest = np.flatnonzero(customers > one_by_one)
    taken = discount * tables[rest]
    more = rng.poisson(pull[rest] * np.log((pull[rest] + customers[rest] - taken) / (pull[rest] + one_by_one - taken)))
    tables[rest] = np.minimum(tables[rest] + more, customers[rest])
    return tables


def fit_spelling(cells: np.ndarray, customers: np.ndarray, sweeps: int = 8, kept: int = 4, seed: int = 3) -> np.ndarray:
    """The log10 probability of every cell, from the customers of the cells that occur."""
    rng, d, a = np.random.default_rng(seed), SPELLING_DISCOUNT, SPELLING_CONCENTRATION
    lowest = np.zeros(CLASSES**3 * DISHES, np.float32)
    lowest[cells] = customers
    parents = [np.full((CLASSES**k, DISHES), 1 / DISHES, np.float32) for k in range(3)]
    totals = [np.ones((CLASSES**k, 1), np.float32) for k in range(4)]
    mean = np.zeros((CLASSES**3, DISHES), np.float32)
    for sweep in range(sweeps):
        levels, counts = [], lowest.reshape(CLASSES**3, DISHES)
        for k in (3, 2, 1, 0):
            above = np.tile(parents[k - 1], (CLASSES, 1)) if k else np.full((1, DISHES), 1 / DISHES, np.float32)
            used = counts > 0
            tables = np.zeros_like(counts)
            tables[used] = seat(counts[used], ((a + d * totals[k]) * above)[used], d, rng)
            totals[k] = tables.sum(1, keepdims=True)
            levels.append((counts, tables))
            counts = tables.reshape(CLASSES, -1, DISHES).sum(0) if k else counts
        predictive = np.full((1, DISHES), 1 / DISHES, np.float32)
        for k, (counts, tables) in enumerate(reversed(levels)):
            n = counts.sum(1, keepdims=True)
            predictive = (counts - d * tables + (a + d * totals[k]) * (np.tile(predictive, (CLASSES, 1)) if k else predictive)) / (a + n)
            if k < 3:
                parents[k] = predictive
        if sweep >= sweeps - kept:
            mean += predictive / kept
    return np.log10(mean.ravel())


@dataclass(frozen=True)
class WordModel:
    """The word restaurant's totals with the spelling model below it."""

    spelling: np.ndarray
    customers: int
    types: int
    tables: float
    discount: float

    def seat(self, words: pa.Array, customers: np.ndarray, seatings: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """The pull of a new table with each word, and each word's mean number of tables."""
        cells, starts = spell(words)
        spelled = 10 ** np.add.reduceat(self.spelling[cells], starts, dtype=np.float64)
        drawn = SPELLED * spelled + (1 - SPELLED) / (self.types + 1)
        pull = (CONCENTRATION + self.discount * self.tables) * drawn
        rng = np.random.default_rng(seed)
        return pull, sum(seat(customers, pull, self.discount, rng) for _ in range(seatings)) / seatings

    def log_probability(self, words: pa.Array, customers: np.ndarray, seatings: int = 4, seed: int = 5) -> np.ndarray:
        """The log10 predictive probability of each word, averaged over seatings."""
        pull, tables = self.seat(words, customers, seatings, seed)
        return np.log10((customers - self.discount * tables + pull) / (CONCENTRATION + self.customers))


def count_words(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each distinct word of ``docs`` (``chunk``, ``text``, ``held_out``), with its chunks and its counts in texts not held out.

    ``n`` is how often it occurs, ``tables`` the number of tables in its restaurant of following
    words, and ``customers`` how many customers other restaurants send to the parent for it.
    """

    def count(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys = distinct_pairs(table)
        together, speaks = counts_of_chunk(answers)
        tables_of = np.where(speaks, together**PAIR_DISCOUNT, 0)
        found = []
        for part, words in split_slices(table):
            before, word, key = neighbours(words)
            size = len(words.vocabulary) + 1
            distinct, first = np.unique(key, return_index=True)
            place = np.searchsorted(keys, distinct)
            tables = tables_of[place]
            # Later slices have some of these pairs again.
            tables_of[place] = 0
            columns = {
                "word": pa.concat_arrays([words.vocabulary, pa.array([""], pa.large_string())]).cast(pa.string()),
                "n": np.bincount(word, np.repeat(~part["held_out"].to_numpy(zero_copy_only=False), words.counts + 1), size).astype(np.int64),
                "tables": np.bincount(before[first], tables, size),
                "customers": np.bincount(word[first], tables, size),
            }
            found.append(pa.table(columns))
        total = pa.concat_tables(found).group_by("word").aggregate([(column, "sum") for column in ("n", "tables", "customers")])
        chunk = pa.array(np.full(len(total), table["chunk"][0].as_py()), pa.int32())
        single = lambda column: total[column].cast(pa.float32(), safe=False)
        return pa.table({"chunk": chunk, "word": total["word"], "n": total["n_sum"], "tables": single("tables_sum"), "customers": single("customers_sum")})

    texts = docs.select("chunk", "text", "held_out").groupBy("chunk")
    by_chunk = texts.cogroup(pairs.groupBy("chunk")).applyInArrow(count, "chunk int, word string, n long, tables float, customers float")
    return by_chunk.groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("tables").alias("tables"), F.ceil(F.round(F.sum("customers"), 2)).alias("customers"), F.collect_list("chunk").alias("chunks")
    )


def fit(words: DataFrame, sweeps: int = 2) -> WordModel:
    """Sample seatings for ``words`` (``word``, ``customers``) and fit the spelling model on the tables' words."""
    n = F.col("customers")
    total, types, ones, twos = words.agg(F.sum("n"), F.count_if(n > 0), F.count_if(n == 1), F.count_if(n == 2)).first()
    discount = min(0.95, max(0.05, (ones or 0) / max(1, (ones or 0) + 2 * (twos or 0))))
    model = WordModel(np.zeros(0), total or 0, types or 0, types or 0, discount)
    for sweep in range(sweeps):

        def tables(batches: Iterator[pa.RecordBatch], model: WordModel = model, sweep: int = sweep) -> Iterator[pa.RecordBatch]:
            cells_of_task = np.zeros(CLASSES**3 * DISHES)
            for batch in batches:
                if batch.num_rows:
                    customers = batch.column("customers").to_numpy()
                    seated = model.seat(batch.column("word"), customers, 1, sweep)[1] if sweep else np.ones(len(customers))
                    cells, starts = spell(batch.column("word"))
                    sizes = np.diff(np.append(starts, len(cells)))
                    np.add.at(cells_of_task, cells, np.repeat(seated, sizes))
            used = np.flatnonzero(cells_of_task)
            yield pa.record_batch({"cell": used, "customers": cells_of_task[used].astype(np.int64)})

        found = words.where("customers > 0").select("word", "customers").mapInArrow(tables, "cell long, customers long")
        found = found.groupBy("cell").agg(F.sum("customers").alias("customers")).toPandas()
        ends = found["cell"] % DISHES == DISHES - 1
        model = WordModel(fit_spelling(found["cell"].to_numpy(), found["customers"].to_numpy()), model.customers, model.types, float(found["customers"][ends].sum()), discount)
    return model


def score_words(words: DataFrame, model: WordModel) -> DataFrame:
    """``chunk``, ``word``, ``n``, ``tables`` and ``score`` (log10 probability) for each chunk that a word occurs in."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.log_probability(batch.column("word"), batch.column("customers").to_numpy()).astype(np.float32)
                yield batch.drop_columns(["customers"]).append_column("score", pa.array(scores))

    scored = words.select("word", "n", F.col("tables").cast("float"), "chunks", "customers").mapInArrow(score, "word string, n long, tables float, chunks array<int>, score float")
    return scored.select(F.explode("chunks").alias("chunk"), "word", "n", "tables", "score")


def text_log_probability(
    words: Words,
    of_word: np.ndarray,
    of_end: float,
    discount: float = TEXT_DISCOUNT,
    concentration: float = TEXT_CONCENTRATION,
    after: tuple[np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """The log10 probability of each text, from the corpus probability of each distinct word and of the end.

    ``after`` tells, for every word and end, its share of what follows the word before it, and the
    part left there for the word's own probability.
    """
    of_token, of_end = of_word[words.code], np.full(words.texts, of_end)
    if after:
        share, left = after
        ends = np.cumsum(words.counts) + np.arange(words.texts)
        of_token = np.delete(share, ends) + np.delete(left, ends) * of_token
        of_end = share[ends] + left[ends] * of_end
    key = words.row * len(words.vocabulary) + words.code
    order = np.argsort(key, kind="stable")
    new = np.append(True, np.diff(key[order]) > 0)[: len(key)]
    place = np.arange(len(key))
    earlier = np.empty(len(key), np.int64)
    earlier[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    size = words.counts
    start = np.cumsum(size) - size
    types = np.append(0, np.cumsum(earlier == 0))
    seated, tables = place - start[words.row], types[:-1] - types[start[words.row]]
    own = np.maximum(earlier - discount, 0)
    p = (own + (concentration + discount * tables) * of_token) / (concentration + seated)
    p_end = (concentration + discount * (types[start + size] - types[start])) * of_end / (concentration + size)
    return np.bincount(words.row, np.log10(p), words.texts) + np.log10(p_end)


def score_texts(docs: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``) with a model of all texts that are not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts alone), ``score`` (log10
    probability by the model) and ``perplexity`` (by the model, per token).
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), held_out(folds).alias("held_out"))
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = 1 + text_bytes // CHUNK_BYTES
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 100)), F.lit(chunks)).cast("int"))
    pairs = stage(count_pairs(docs, chunks), "corpus-pairs")
    words = stage(count_words(docs, pairs), "corpus-words")
    model = fit(words)
    tokens, known = (total or 0 for total in words.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first())

    def score(texts: pa.Table, told: pa.Table) -> pa.Table:
        of_words = pc.is_valid(told["word"])
        scored, together = told.filter(of_words), counts_of_chunk(told.filter(pc.invert(of_words)))[0]
        names = scored["word"].combine_chunks().cast(pa.large_string())
        counts, tables, scores = (scored[column].to_numpy() for column in ("n", "tables", "score"))
        keys = distinct_pairs(texts)
        # Texts don't depend on each other, so slices bound the memory of a task.
        parts = [score_slice(part, words, names, counts, tables, scores, keys, together) for part, words in split_slices(texts)]
        return pa.concat_tables(parts)

    def score_slice(texts: pa.RecordBatch, words: Words, names: pa.Array, counts: np.ndarray, tables: np.ndarray, scores: np.ndarray, keys: np.ndarray, together: np.ndarray) -> pa.Table:
        place = pc.index_in(pa.concat_arrays([words.vocabulary, pa.array([""], pa.large_string())]), names).to_numpy()
        n, p = counts[place], 10 ** scores[place].astype(np.float64)
        before, _, key = neighbours(words)
        distinct, which = np.unique(key, return_inverse=True)
        customers = together[np.searchsorted(keys, distinct)][which]
        seats = PAIR_CONCENTRATION + n[before]
        share = (customers - PAIR_DISCOUNT * customers**PAIR_DISCOUNT) / seats
        left = (PAIR_CONCENTRATION + PAIR_DISCOUNT * tables[place][before]) / seats
        logp = text_log_probability(words, p[:-1], p[-1], after=(share, left))
        base = np.log10((n + 0.1) / (tokens + 0.1 * (known + 1)))
        total = lambda values: np.bincount(words.row, values[words.code], words.texts) + values[-1]
        size = words.counts + 1
        columns = {
            "doc_id": texts["doc_id"],
            "held_out": texts["held_out"],
            "n_tokens": size,
            "n_known": total((n > 0).astype(float)).astype(np.int64),
            "train_tokens": np.full(len(size), tokens),
            "base_score": total(base),
            "score": logp,
            "perplexity": 10 ** np.minimum(-logp / size, 300),
        }
        return pa.table(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"
    told = score_words(words, model).unionByName(pairs, allowMissingColumns=True)
    return docs.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(score, result)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents."""
    return score_texts(spark.read.parquet(join_path(folder, "documents.parquet")))
