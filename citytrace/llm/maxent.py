"""A hashed maximum-entropy language model.

The next word's probability is a softmax over the features of its history: the last
word, the last two words, and the word before the last (a skip feature), each hashed
to a row of weights. The softmax is factored: first the word's class (64 classes by
frequency), then the word within its class. Words beyond the model's vocabulary
share one symbol; within it each has its corpus frequency.

Training is distributed. In each round, tasks sum the gradient over their documents:
how often each feature and outcome occurred, and how often the model expected it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace.llm.staging import staged
from citytrace.llm.textbytes import byte_table, flat_bytes, stretches, words_of

SIDE = 64
"""Classes, and words in a class."""

CLASS_ROWS, WORD_ROWS = 1 << 11, 1 << 13
"""Hashed weight rows of the class softmax and of the word softmax."""

COMMON_WORDS = 200_000
"""Counts that are broadcast; rarer words are counted by a join."""

ROUNDS = 8
"""Gradient rounds; each reads another slice of the training documents, and together they read all."""

TASKS_A_CORE = 2
"""Most tasks of a gradient round for each core."""

RATE = 0.4
CONTEXTS_AT_ONCE = 4096
TOKENS_AT_ONCE = 1 << 18
"""Tokens whose gradient is summed in single precision before it goes to the totals."""

WORDS = byte_table("printing")
END = np.uint64(0x5EED_0E0D)
"""Code of the token that ends each document."""

TAIL = SIDE * SIDE - 1
"""Symbol of all words beyond the model's vocabulary."""


def document_tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For stretches of documents i to j: `i, j`, all token codes, and each document's bounds."""
    data, bounds = flat_bytes(column)
    for i, j in stretches(bounds):
        words = words_of(data, bounds[i : j + 1], WORDS)
        first = words.first + np.arange(j - i + 1)
        codes = np.full(first[-1], END, np.uint64)
        inside = np.ones(len(codes), bool)
        inside[first[1:] - 1] = False
        codes[inside] = words.codes
        yield i, j, codes, first


def token_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each token: `code, n`."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [codes for _, _, codes, _ in document_tokens(batch.column(0))]
            if codes:
                distinct, counts = np.unique(np.concatenate(codes), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(counts)], ["code", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The commonest words by ascending code, with their counts and model symbols, and the corpus totals."""

    codes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    tokens: int
    distinct: int
    tail_tokens: int
    tail_distinct: int

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts (0 if not common) and symbols."""
        if not len(self.codes):
            return np.zeros(len(codes), np.int64), np.full(len(codes), TAIL)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[at] == codes
        return np.where(known, self.counts[at], 0), np.where(known, self.symbols[at], TAIL)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Broadcastable part of the counts; the model's own words are the most frequent."""
    tokens, distinct = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    common = counts.orderBy(F.desc("n"), "code").limit(COMMON_WORDS).toArrow()
    codes, n = common["code"].to_numpy().astype(np.int64).view(np.uint64), common["n"].to_numpy().astype(np.int64)
    symbols, order = np.minimum(np.arange(len(codes)), TAIL), np.argsort(codes)
    tokens = tokens or 0
    return Vocabulary(
        codes[order], n[order], symbols[order], tokens, distinct, tokens - int(n[:TAIL].sum()), distinct - min(len(codes), TAIL)
    )


def _features(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes of the history features of each token (4 rows): none, last word, last two, the one before the last."""
    one, two = np.full(len(symbols), TAIL + 1), np.full(len(symbols), TAIL + 1)
    one[1:], two[2:] = symbols[:-1], symbols[:-2]
    starts = first[:-1]
    one[starts], two[starts] = TAIL + 1, TAIL + 1
    two[(starts + 1)[starts + 1 < len(symbols)]] = TAIL + 1
    two[starts] = TAIL + 1
    return np.stack([np.zeros(len(symbols), np.int64), one * 4 + 1, (two * 8191 + one) * 4 + 2, two * 4 + 3])


def _rows(features: np.ndarray, classes: np.ndarray | None) -> np.ndarray:
    """Weight rows of each feature in the class softmax or, with classes, in the word softmax."""
    keys, reserved, rows = (features, 1, CLASS_ROWS) if classes is None else (features * SIDE + classes, SIDE, WORD_ROWS)
    mixed = (keys * 0x9E3779B1 + 0x7F4A7C15) & 0xFFFFFFFFFFFF
    found = reserved + (mixed ^ mixed >> 17) % (rows - reserved)
    found[0] = 0 if classes is None else classes  # the empty feature has rows of its own
    return found


def _contexts(features: np.ndarray, classes: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The different histories (with classes, of each class), a bounded number at a time.

    Yields their weight rows, the tokens that have them, context after context, and the
    number of tokens of each. A softmax is the same for all tokens of a context.
    """
    keys = features[2] if classes is None else features[2] + (classes << 40)  # the last two words make up the history
    order = np.argsort(keys)
    bounds = np.append(np.flatnonzero(np.diff(keys[order], prepend=-1)), len(keys))
    for a in range(0, len(bounds) - 1, CONTEXTS_AT_ONCE):
        own = bounds[a : a + CONTEXTS_AT_ONCE + 1]
        one = order[own[:-1]]
        rows = _rows(features[:, one], None if classes is None else classes[one])
        yield rows, order[own[0] : own[-1]], np.diff(own)


def _softmax(weights: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponential scores of all outcomes in each context, and their sum; the quotients are the probabilities."""
    scores = weights.take(rows[0], axis=0)
    for row in rows[1:]:
        scores += weights.take(row, axis=0)
    if scores.max() > 80 or scores.min() < -80:  # the exponentials might leave the range of single precision
        scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    return scores, np.einsum("ij->i", scores)


def _add_rows(target: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Adds each value to its row of the target, two numbers at a time as one complex number."""
    pairs = np.arange(SIDE // 2)
    at = (rows[:, None] * len(pairs) + pairs).reshape(-1)
    np.add.at(target.reshape(-1).view(np.complex64), at, values.reshape(-1).view(np.complex64))


@dataclass
class MaxentModel:
    """Weights of both softmaxes."""

    by_class: np.ndarray
    by_word: np.ndarray

    @classmethod
    def unigram(cls, vocab: Vocabulary) -> MaxentModel:
        """Starts from the symbols' frequencies."""
        n = np.bincount(vocab.symbols, vocab.counts, SIDE * SIDE) + 0.5
        n[TAIL] = vocab.tail_tokens + 0.5
        n = n.reshape(SIDE, SIDE)
        model = cls(np.zeros((CLASS_ROWS, SIDE), np.float32), np.zeros((WORD_ROWS, SIDE), np.float32))
        model.by_class[0] = np.log(n.sum(axis=1))
        model.by_word[:SIDE] = np.log(n)
        return model

    def log10(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log probability of each symbol after its history."""
        features, classes = _features(symbols, first), symbols // SIDE
        p = np.ones(len(symbols))
        for weights, given, outcome in ((self.by_class, None, classes), (self.by_word, classes, symbols % SIDE)):
            for rows, at, sizes in _contexts(features, given):
                scores, sums = _softmax(weights, rows)
                context = np.repeat(np.arange(len(sizes)), sizes)
                p[at] *= scores[context, outcome[at]] / sums[context]
        return np.log10(np.maximum(p, 1e-30))

    def add_gradient(self, symbols: np.ndarray, first: np.ndarray, seen: MaxentModel, expected: MaxentModel) -> None:
        """Adds how often each feature met each outcome, and how often the model expects it to."""
        features = _features(symbols, first)
        for a in range(0, len(symbols), TOKENS_AT_ONCE):
            part, own = symbols[a : a + TOKENS_AT_ONCE], features[:, a : a + TOKENS_AT_ONCE]
            classes = part // SIDE
            met, meant = _empty(np.float32), _empty(np.float32)
            for weights, given, outcome, counts, means in (
                (self.by_class, None, classes, met.by_class, meant.by_class),
                (self.by_word, classes, part % SIDE, met.by_word, meant.by_word),
            ):
                for rows, at, sizes in _contexts(own, given):
                    p, sums = _softmax(weights, rows)
                    p *= (sizes / sums).astype(np.float32)[:, None]
                    for row in rows:
                        np.add.at(counts.reshape(-1), np.repeat(row, sizes) * SIDE + outcome[at], np.float32(1))
                    runs = np.flatnonzero(np.diff(rows[0], prepend=-1))  # the empty feature's rows ascend
                    for row, values in zip(rows[0][runs], np.split(p, runs[1:]), strict=True):
                        means[row] += values.sum(axis=0)
                    for row in rows[1:]:
                        _add_rows(means, row, p)
            for total, more in ((seen, met), (expected, meant)):
                total.by_class += more.by_class
                total.by_word += more.by_word


def _empty(kind: type[np.floating]) -> MaxentModel:
    return MaxentModel(np.zeros((CLASS_ROWS, SIDE), kind), np.zeros((WORD_ROWS, SIDE), kind))


def train_round(docs: DataFrame, vocab: Vocabulary, model: MaxentModel) -> MaxentModel:
    """One gradient step over `docs`.

    Each weight moves by the logarithm of seen over expected counts: the gradient
    (seen minus expected), scaled so that rare and frequent features learn alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocab, model))
    height = 512

    def gradient(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, now = shared.value
        seen, expected = _empty(np.float64), _empty(np.float64)
        for batch in batches:
            for _, _, codes, first in document_tokens(batch.column(0)):
                now.add_gradient(words.look_up(codes)[1], first, seen, expected)
        both = np.stack([np.concatenate([seen.by_class, seen.by_word]), np.concatenate([expected.by_class, expected.by_word])])
        if both.any():
            tiles = [both[:, k : k + height].astype(np.float32).tobytes() for k in range(0, both.shape[1], height)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(tiles)), pa.int64()), pa.array(tiles, pa.binary())], ["tile", "sums"])

    def add(tiles: pa.Table) -> pa.Table:
        total = np.zeros(2 * height * SIDE)
        for chunk in tiles["sums"]:
            total += np.frombuffer(chunk.as_buffer(), np.float32)
        return pa.table({"tile": tiles["tile"][:1], "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    schema = "tile long, sums binary"
    sums = docs.select(F.col("text").cast("string")).mapInArrow(gradient, schema).groupBy("tile").applyInArrow(add, schema)
    step = np.zeros((CLASS_ROWS + WORD_ROWS, SIDE), np.float32)
    for tile, raw in sums.collect():  # as many bytes as the model has, however large the corpus
        seen, expected = np.frombuffer(raw, np.float32).reshape(2, height, SIDE)
        step[tile * height : (tile + 1) * height] = RATE * np.clip(np.log((seen + 1) / (expected + 1)), -3, 3)
    shared.unpersist()
    return MaxentModel(model.by_class + step[:CLASS_ROWS], model.by_word + step[CLASS_ROWS:])


def train(docs: DataFrame, vocab: Vocabulary, rounds: int = ROUNDS) -> MaxentModel:
    """Trains on all of `docs` (`doc_id, text`), each in one of the rounds.

    Every task of a round passes on sums as large as the model, so the number of tasks
    follows the cores and not the files: more partitions would only take more disk.
    """
    model = MaxentModel.unigram(vocab)
    tasks = TASKS_A_CORE * docs.sparkSession.sparkContext.defaultParallelism
    for k in range(rounds):
        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == k)
        model = train_round(part.coalesce(tasks), vocab, model)
    return model


def score(docs: DataFrame, counts: DataFrame, vocab: Vocabulary, model: MaxentModel) -> DataFrame:
    """For each row: `doc_id, n_tokens, n_known, base_score, score`.

    `base_score` is the text's log10 probability under add-one word frequencies,
    `score` under the model. Both count the end of the text as a token, the only one
    of a null or empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocab, model))
    names = ["row", "doc_id", "n_tokens", "n_common", "n_tail", "common_sum", "tail_sum", "model_sum", "rare"]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, now = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for i, j, codes, first in document_tokens(batch.column(1)):
                counts, symbols = words.look_up(codes)
                logs, starts, common = np.log10(counts + 1), first[:-1], counts > 0
                rare = np.concatenate([[0], np.cumsum(~common)])[first]
                sums = [
                    np.diff(first),
                    np.add.reduceat(common, starts, dtype=np.int64),
                    np.add.reduceat(symbols == TAIL, starts, dtype=np.int64),
                    np.add.reduceat(logs, starts),
                    np.add.reduceat(np.where(symbols == TAIL, logs, 0), starts),
                    np.add.reduceat(now.log10(symbols, first), starts),
                ]
                rare_codes = pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(codes[~common].view(np.int64)))
                columns = [pa.array(np.arange(row, row + j - i)), batch.column(0).slice(i, j - i), *map(pa.array, sums), rare_codes]
                row += j - i
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = (
        "row long, doc_id long, n_tokens long, n_common long, n_tail long, "
        "common_sum double, tail_sum double, model_sum double, rare array<long>"
    )
    rows = staged(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, schema), "scores")
    rare = (
        rows.select("row", F.explode("rare").alias("code"))
        .join(counts, "code")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_sum"))
    )
    rare_sum = F.coalesce("rare_sum", F.lit(0.0))
    all_words = F.log10(F.lit(float(vocab.tokens + vocab.distinct + 1)))
    tail_words = F.log10(F.lit(float(vocab.tail_tokens + vocab.tail_distinct + 1)))
    return (
        rows.drop("rare")
        .join(rare, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            (F.col("common_sum") + rare_sum - F.col("n_tokens") * all_words).alias("base_score"),
            (F.col("model_sum") + F.col("tail_sum") + rare_sum - F.col("n_tail") * tail_words).alias("score"),
        )
    )


def held_out(doc_id: F.Column) -> F.Column:
    """True for the seventh of the documents that training leaves out; a null id is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(True))


def scored_documents(docs: DataFrame) -> DataFrame:
    """Learns from the documents outside the held-out seventh, then scores all.

    `doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`.
    """
    taught = docs.where(~held_out(F.col("doc_id")))
    counts = staged(token_counts(taught), "counts")
    vocab = vocabulary(counts)
    return score(docs, counts, vocab, train(taught, vocab)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(vocab.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of the whole `documents` table."""
    return scored_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
