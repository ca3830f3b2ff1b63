"""Language identification by prediction by partial matching (PPM).

Each language has a variable-order context tree over bytes: up to three bytes of
context, then the byte that follows. A text's code length under a tree is the
number of bits that an ideal PPM coder would spend on it with the tree's
statistics held fixed. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citytrace.llm.staging import staged
from citytrace.llm.textbytes import flat_bytes, stretches

ORDER = 3
CONTEXTS = 150_000
"""Grams kept of each language and order, the most frequent first ..."""

ENTRIES = 6_000_000
"""... and of all languages together: the bound of the model's size. More languages keep fewer grams each."""

CELLS = 1 << 22
"""Code lengths, of grams times languages, that a task holds at a time."""

UNKNOWN = "und"

_EMPTY = np.uint32(0)


def grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each byte with the three before it, as one number; a text is preceded by zero bytes."""
    base = int(bounds[0])
    text = data[base : int(bounds[-1])].astype(np.uint32)
    out = text.copy()
    starts = np.unique(bounds[:-1] - base)
    starts = starts[starts < len(text)]
    for back in range(1, ORDER + 1):
        shifted = np.zeros_like(text)
        shifted[back:] = text[:-back] << np.uint32(8 * back)
        for ahead in range(back):
            at = starts + ahead
            shifted[at[at < len(text)]] = 0
        out |= shifted
    return out


def gram_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each byte with its context: `lang, gram, n`.

    Rows without a language or text teach nothing.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            data, bounds = flat_bytes(batch.column(1))
            found: dict[str, list[np.ndarray]] = {}
            for i, j in stretches(bounds):
                own = grams(data, bounds[i : j + 1])
                sizes = np.diff(bounds[i : j + 1])
                for lang in set(langs[i:j]):
                    found.setdefault(lang, []).append(own[np.repeat(langs[i:j] == lang, sizes)])
            for lang, parts in found.items():
                distinct, counts = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(distinct), pa.string()), pa.array(distinct.astype(np.int64)), pa.array(counts)],
                    ["lang", "gram", "n"],
                )

    labelled = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    rows = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class Counts:
    """Numbers by gram and language, of which most are 0 and not stored."""

    keys: np.ndarray  # distinct grams, ascending
    first: np.ndarray  # key i has entries first[i] to first[i + 1]
    langs: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, langs: np.ndarray, values: np.ndarray) -> Counts:
        """From one entry for each key and language that occur together."""
        order = np.argsort(keys, kind="stable")
        distinct, sizes = np.unique(keys, return_counts=True)
        return cls(distinct, np.concatenate([[0], np.cumsum(sizes)]), langs[order].astype(np.int32), values[order].astype(np.float64))

    def rows(self, wanted: np.ndarray, width: int) -> np.ndarray:
        """The numbers of the wanted keys, a column for each of `width` languages."""
        out = np.zeros((len(wanted), width))
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = np.flatnonzero(self.keys[at] == wanted)
            starts = self.first[at[found]]
            sizes = self.first[at[found] + 1] - starts
            entry = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            out[np.repeat(found, sizes), self.langs[entry]] = self.values[entry]
        return out


@dataclass
class ContextTrees:
    """Frozen statistics of all languages.

    For each order k (0 to 3): how often each gram of k + 1 bytes occurs, and how often
    each context of k bytes, with its number of distinct followers. Rare grams are left
    out, but count in the statistics of their contexts.
    """

    langs: list[str]
    counts: list[Counts]
    totals: list[Counts]
    followers: list[Counts]

    def code_lengths(self, wanted: np.ndarray) -> np.ndarray:
        """Bits that each language's tree spends on each gram's last byte, after the others.

        The longest known context codes the byte; a byte that it has not seen costs an
        escape (as often expected as the context has distinct followers) and a shorter
        context. Below all, every byte value is equally likely.
        """
        width = len(self.langs)
        bits = np.zeros((len(wanted), width))
        open_ = np.ones(bits.shape, bool)
        for k in range(ORDER, -1, -1):
            known = wanted & np.uint32((1 << 8 * (k + 1)) - 1)
            count = self.counts[k].rows(known, width)
            total = self.totals[k].rows(known >> np.uint32(8), width)
            follow = self.followers[k].rows(known >> np.uint32(8), width)
            seen = open_ & (count > 0)
            escaped = open_ & (count == 0) & (total > 0)
            bits[seen] += np.log2((total + follow)[seen]) - np.log2(count[seen])
            bits[escaped] += np.log2((total + follow)[escaped]) - np.log2(follow[escaped])
            open_ &= ~seen
        bits[open_] += 8
        return bits


def _least_counts(grams_: DataFrame, most: int) -> DataFrame:
    """For each language the count from which on at most `most` of its grams remain: `lang, least`.

    Found on the number of grams by count, which is short, so no language is sorted in one task.
    """
    more = Window.partitionBy("lang").orderBy(F.desc("n"))
    by_count = grams_.groupBy("lang", "n").agg(F.count(F.lit(1)).alias("grams")).withColumn("kept", F.sum("grams").over(more))
    return by_count.groupBy("lang").agg(F.coalesce(F.min(F.when(F.col("kept") <= most, F.col("n"))), F.max("n") + 1).alias("least"))


def train(docs: DataFrame, contexts: int = CONTEXTS, entries: int = ENTRIES) -> ContextTrees:
    """Context trees of every language in `docs` (columns `lang`, `text`)."""
    all_grams = staged(gram_counts(docs), "grams")
    langs = sorted(r["lang"] for r in all_grams.select("lang").distinct().collect())
    column = {lang: i for i, lang in enumerate(langs)}
    most = min(contexts, entries // max(len(langs), 1))
    trees = ContextTrees(langs, [], [], [])

    def fetched(rows: DataFrame, *values: str) -> Iterator[Counts]:
        table = rows.toArrow()
        names = table["lang"].combine_chunks().dictionary_encode()
        own = np.array([column[x] for x in names.dictionary.to_pylist()], np.int64)[names.indices.to_numpy()]
        for value in values:
            yield Counts.of(table["gram"].to_numpy().astype(np.uint32), own, table[value].to_numpy())

    for k in range(ORDER + 1):
        cut = F.col("gram").bitwiseAND((1 << 8 * (k + 1)) - 1)
        of_order = all_grams.groupBy("lang", cut.alias("gram")).agg(F.sum("n").alias("n"))
        judged = of_order.join(F.broadcast(_least_counts(of_order, most)), "lang")
        trees.counts += fetched(judged.where("n >= least"), "n")
        by_context = judged.groupBy("lang", F.shiftright("gram", 8).alias("gram")).agg(
            F.sum("n").alias("total"), F.count(F.lit(1)).alias("followers"), F.max(F.col("n") >= F.col("least")).alias("used")
        )
        totals, followers = fetched(by_context.where("used"), "total", "followers")
        trees.totals.append(totals)
        trees.followers.append(followers)
    return trees


class Scorer:
    """Code lengths of whole texts; remembers those of frequent grams."""

    SLOTS = 1 << 20

    def __init__(self, trees: ContextTrees) -> None:
        self.trees = trees
        # Fewer grams are remembered if each has the code lengths of many languages.
        self.places = max(min(self.SLOTS, 4 * CELLS // max(len(trees.langs), 1)).bit_length() - 1, 8)
        top = trees.counts[ORDER]
        often = np.add.reduceat(top.values, top.first[:-1]) if len(top.keys) else top.values
        known = top.keys[np.argsort(often, kind="stable")]  # the most frequent take a slot last
        self.slot_gram = np.zeros(1 << self.places, np.uint32)
        self.slot_gram[self._slots(known)] = known
        used = np.flatnonzero(self.slot_gram)
        self.slot_row = np.zeros(1 << self.places, np.int32)
        self.slot_row[used] = np.arange(len(used))
        self.bits = np.zeros((len(used), len(trees.langs)), np.float32)
        for part in self._parts(len(used)):
            self.bits[part] = trees.code_lengths(self.slot_gram[used[part]])

    def _slots(self, wanted: np.ndarray) -> np.ndarray:
        return (wanted * np.uint32(2654435761)) >> np.uint32(32 - self.places)

    def _parts(self, n: int) -> Iterator[slice]:
        """Stretches of `n` grams whose code lengths fit in memory."""
        step = max(CELLS // max(len(self.trees.langs), 1), 1)
        return (slice(a, a + step) for a in range(0, n, step))

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits of each text under each language."""
        out = np.zeros((len(bounds) - 1, len(self.trees.langs)))
        for i, j in stretches(bounds):
            wanted = grams(data, bounds[i : j + 1])
            if not len(wanted):
                continue
            edges = bounds[i : j + 1] - bounds[i]
            slots = self._slots(wanted)
            known = (self.slot_gram[slots] == wanted) & (wanted != _EMPTY)
            if known.any():
                row = self.slot_row[slots]
                for lang in range(out.shape[1]):
                    total = np.concatenate([[0.0], np.cumsum(np.where(known, self.bits[:, lang][row], 0), dtype=np.float64)])
                    out[i:j, lang] = total[edges[1:]] - total[edges[:-1]]
            # The others are coded once for each text that they occur in.
            others = np.flatnonzero(~known)
            text = np.searchsorted(edges, others, "right") - 1
            pairs, times = np.unique(text << 32 | wanted[others], return_counts=True)
            for part in self._parts(len(pairs)):
                bits = self.trees.code_lengths((pairs[part] & 0xFFFFFFFF).astype(np.uint32)) * times[part, None]
                np.add.at(out, i + (pairs[part] >> 32), bits)
        return out


def has_letter(text: F.Column) -> F.Column:
    """False for null."""
    return F.coalesce(text.cast("string").rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """For each row: `doc_id, lang_pred, score`.

    `lang_pred` is "und", with score 0, for a text that is null or has no letter, and
    for every text if no language was learned. Otherwise the score is the language's
    share of probability under equal priors. Equal code lengths go to the first
    language by name.
    """
    model = docs.sparkSession.sparkContext.broadcast(trees)
    scorers: list[Scorer] = []

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not scorers:
            scorers.append(Scorer(model.value))
        langs = model.value.langs
        for batch in batches:
            data, bounds = flat_bytes(batch.column(1))
            lettered = np.array(batch.column(2).to_pylist(), bool)
            bits = scorers[0].score(data, bounds)
            if langs:
                best = bits.argmin(axis=1)
                share = 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
                names = [langs[b] if has else UNKNOWN for b, has in zip(best.tolist(), lettered.tolist(), strict=True)]
                share = np.where(lettered, share, 0.0)
            else:
                names, share = [UNKNOWN] * len(batch), np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(share, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), has_letter(F.col("text")).alias("lettered"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: F.Column) -> F.Column:
    """True for the third of the documents that training leaves out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def learned_trees(docs: DataFrame) -> ContextTrees:
    """Learns from the documents outside the held-out third."""
    return train(docs.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(True))))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Learns from the documents outside the held-out third, then predicts all: `doc_id, held_out, lang_pred, score`."""
    trees = learned_trees(docs)
    out = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    return identify(docs, trees).select("doc_id", out.alias("held_out"), "lang_pred", "score")


def drop_unidentified(docs: DataFrame, raw_bits: float = 8.0) -> DataFrame:
    """`docs` without the documents that have no recognisable language.

    These are texts that are null or have no letter, and texts for which no learned language
    gives a shorter code than `raw_bits` a byte, their plain length. Each row is judged by
    its own text, whatever its `doc_id`. If `docs` teaches no language, as without labels,
    only texts without a letter go.
    """
    trees = learned_trees(docs)
    lettered = docs.where(has_letter(F.col("text")))
    if not trees.langs:
        return lettered
    model = docs.sparkSession.sparkContext.broadcast(trees)
    scorers: list[Scorer] = []
    text = docs.columns.index("text")

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not scorers:
            scorers.append(Scorer(model.value))
        for batch in batches:
            data, bounds = flat_bytes(batch.column(text))
            bits = scorers[0].score(data, bounds).min(axis=1)
            yield batch.filter(pa.array(bits < raw_bits * np.diff(bounds)))

    return lettered.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the whole `documents` table."""
    return predicted_languages(spark.read.parquet(f"{data_dir}/documents.parquet"))
