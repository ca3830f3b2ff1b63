"""Benchmark passages in a corpus, found through a distributed positional inverted index.

The index has one row per block of documents with the block's postings: for each
term its positions, ascending. It is written once and searched as often as
needed. A search starts from the rarest term of each benchmark window, aligns
the term's place in the window with each of its postings, and intersects the
neighbouring terms' postings, shifted by their distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citytrace.llm.staging import staged
from citytrace.llm.textbytes import byte_table, flat_bytes, stretches, words_of

WINDOW = 13
"""Consecutive benchmark words that make a match."""

BLOCK = 4 << 20
"""Bytes of text in an index row; a longer document has a row of its own."""

PAIRS = 1 << 20
"""Pairs of item and text words that a task compares at a time, about."""

AGREE = 10
"""Words of a window that a near passage has in their places."""

ITEM_BYTES = 32 << 20
"""Bytes of benchmark text that one search broadcasts; a larger benchmark takes several."""

WORDS = byte_table("alphanumeric")

INDEX_SCHEMA = "doc_ids array<long>, n_words array<long>, terms binary, counts binary, positions binary"


@dataclass
class Items:
    """Benchmark items as one array of term codes; item i has words first[i] to first[i + 1]."""

    ids: np.ndarray
    terms: np.ndarray  # number of the word's term in the lexicon
    first: np.ndarray
    lexicon: np.ndarray  # distinct term codes, ascending


def benchmark_items(rows: list[tuple[int, str | None]]) -> Items:
    """Items with no words are left out."""
    data, bounds = flat_bytes(pa.array([text for _, text in rows], pa.string()))
    words = words_of(data, bounds, WORDS)
    used = np.diff(words.first) > 0
    lexicon, terms = np.unique(words.codes, return_inverse=True)
    first = np.append(words.first[:-1][used], len(words.codes))
    return Items(np.array([i for i, _ in rows], np.int64)[used], terms, first, lexicon)


def positional_index(docs: DataFrame, lexicon: np.ndarray | None = None) -> DataFrame:
    """Postings of the documents' words, of all terms or of those in `lexicon` (ascending codes).

    Positions count the block's words from 0, over all its documents in order.
    Null and empty texts have none.
    """
    known = docs.sparkSession.sparkContext.broadcast(lexicon)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flat_bytes(batch.column(1))
            for i, j in stretches(bounds, BLOCK):
                codes, counts = [], []
                for a, b in stretches(bounds[i : j + 1]):
                    words = words_of(data, bounds[i + a : i + b + 1], WORDS)
                    codes.append(words.codes)
                    counts.append(np.diff(words.first))
                terms = np.concatenate(codes)
                positions = np.arange(len(terms), dtype=np.uint32)
                if known.value is not None and len(known.value):
                    at = np.minimum(np.searchsorted(known.value, terms), len(known.value) - 1)
                    positions = positions[known.value[at] == terms]
                elif known.value is not None:
                    positions = positions[:0]
                positions = positions[np.argsort(terms[positions], kind="stable")]
                distinct, sizes = np.unique(terms[positions], return_counts=True)
                row = {
                    "doc_ids": [batch.column(0).slice(i, j - i).to_pylist()],
                    "n_words": [np.concatenate(counts)],
                    "terms": [distinct.tobytes()],
                    "counts": [sizes.astype(np.uint32).tobytes()],
                    "positions": [positions.tobytes()],
                }
                yield pa.RecordBatch.from_pydict(row, INDEX_ARROW)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(index, INDEX_SCHEMA)


INDEX_ARROW = pa.schema(
    [
        ("doc_ids", pa.list_(pa.int64())),
        ("n_words", pa.list_(pa.int64())),
        ("terms", pa.binary()),
        ("counts", pa.binary()),
        ("positions", pa.binary()),
    ]
)


def term_counts(index: DataFrame) -> DataFrame:
    """Occurrences of each indexed term in the corpus: `term` (binary code), `n`."""

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, sizes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                codes = pa.array(np.frombuffer(terms, np.int64))
                yield pa.RecordBatch.from_arrays([codes, pa.array(np.frombuffer(sizes, np.uint32).astype(np.int64))], ["term", "n"])

    rows = index.select("terms", "counts").mapInArrow(counts, "term long, n long")
    return rows.groupBy("term").agg(F.sum("n").alias("n"))


def rarest_places(items: Items, counts: np.ndarray, window: int) -> np.ndarray:
    """Word places of the items from which every window can be found: its rarest term's first one."""
    places = []
    for start, end in zip(items.first[:-1].tolist(), items.first[1:].tolist(), strict=True):
        width = min(window, end - start)
        rarity = counts[items.terms[start:end]]
        places.append(start + np.arange(end - start - width + 1) + np.lib.stride_tricks.sliding_window_view(rarity, width).argmin(axis=1))
    return np.unique(np.concatenate(places)) if places else np.zeros(0, np.int64)


def _agreeing(doc: np.ndarray, item: np.ndarray, at: np.ndarray, place: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words after (or before) each aligned pair of places agree, at most `most`."""
    agreed = np.zeros(len(at), np.int64)
    alive = np.arange(len(at))
    for k in range(1, most + 1):
        alive = alive[doc[at[alive] + step * k] == item[place[alive] + step * k]]
        agreed[alive] = k
    return agreed


@dataclass
class Aligned:
    """A block's text and the items as arrays of term numbers, and places of the items beside equal words of the text.

    Gaps between texts and between items match nothing, so that no match leaves its document or item.
    """

    doc: np.ndarray
    item: np.ndarray
    at: np.ndarray  # word of the text
    place: np.ndarray  # word of the items
    of: np.ndarray  # number of the item
    text: np.ndarray  # number of the document
    shift: np.ndarray  # how far each pair's text was moved by the gaps


def align(
    items: Items, places: np.ndarray, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, first: np.ndarray, window: int
) -> Iterator[Aligned]:
    """Each of the places with each posting of its term, some millions of pairs at a time."""
    pad = window
    doc = np.full(int(first[-1]) + pad * (len(first) + 1), -1, np.int32)
    shift = pad * np.arange(1, len(first))  # document d is moved by pad * (d + 1)
    moved = positions + shift[np.searchsorted(first, positions, "right") - 1]
    numbers = np.searchsorted(items.lexicon, terms)
    doc[moved] = np.repeat(numbers, counts)
    owner = np.repeat(np.arange(len(items.ids)), np.diff(items.first))
    item = np.full(len(items.terms) + pad * (len(items.ids) + 1), -2, np.int32)
    item_place = np.arange(len(items.terms)) + pad * (owner + 1)
    item[item_place] = items.terms

    begins = np.zeros(len(items.lexicon) + 1, np.int64)
    begins[numbers + 1] = counts
    sizes, begins = begins[1:], np.cumsum(begins)
    wanted = sizes[items.terms[places]]
    portion = np.cumsum(wanted) // PAIRS
    for own in np.split(places, np.flatnonzero(np.diff(portion)) + 1):
        wanted = sizes[items.terms[own]]
        which = np.repeat(np.arange(len(own)), wanted)
        rank = np.arange(len(which)) - np.repeat(np.cumsum(wanted) - wanted, wanted)
        at = moved[begins[items.terms[own]][which] + rank]
        text = np.searchsorted(first[:-1] + shift, at, "right") - 1
        yield Aligned(doc, item, at, item_place[own][which], owner[own][which], text, shift[text])


def find_passages(pairs: Aligned, items: Items, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item number, first word and end of each stretch of a block that item windows cover."""
    before = _agreeing(pairs.doc, pairs.item, pairs.at, pairs.place, -1, window - 1)
    needed = np.minimum(window, np.diff(items.first)[pairs.of])
    likely = np.flatnonzero(before + window >= needed)
    after = _agreeing(pairs.doc, pairs.item, pairs.at[likely], pairs.place[likely], 1, window - 1)
    long = before[likely] + after + 1 >= needed[likely]
    hit = likely[long]
    at = pairs.at[hit] - pairs.shift[hit]
    return pairs.of[hit], at - before[hit], at + after[long] + 1


def find_near(pairs: Aligned, items: Items, window: int, agree: int) -> np.ndarray:
    """Pairs around which at least `agree` words of a window (all words of a shorter item) are in their places."""
    # The agreeing words of every window that holds the pair, as differences of running sums.
    sums = np.zeros((2 * window, len(pairs.at)), np.int8)
    for k in range(1 - window, window):
        sums[k + window] = sums[k + window - 1] + (pairs.doc[pairs.at + k] == pairs.item[pairs.place + k])
    most = (sums[window:] - sums[:-window]).max(axis=0)
    return np.flatnonzero(most >= np.minimum(agree, np.diff(items.first)[pairs.of]))


def _blocks(batches: Iterable[pa.RecordBatch], items: Items, places: np.ndarray, window: int) -> Iterator[tuple[pa.Array, np.ndarray, Aligned]]:
    """The ids and word bounds of each index row's documents, with pairs of item places and postings."""
    for batch in batches:
        for row in batch.to_pylist():
            first = np.cumsum([0, *row["n_words"]])
            terms = np.frombuffer(row["terms"], np.uint64)
            sizes = np.frombuffer(row["counts"], np.uint32).astype(np.int64)
            positions = np.frombuffer(row["positions"], np.uint32).astype(np.int64)
            known = np.isin(terms, items.lexicon)
            positions, terms, sizes = positions[np.repeat(known, sizes)], terms[known], sizes[known]
            for pairs in align(items, places, terms, sizes, positions, first, window):
                yield pa.array(row["doc_ids"], pa.int64()), first, pairs


def search(index: DataFrame, items: Items, counts: np.ndarray, window: int = WINDOW) -> DataFrame:
    """Where item windows occur: `doc_id, item_id, first_word, end_word` (end exclusive), by document.

    `counts` has the corpus occurrences of each lexicon term and only guides the search.
    """
    query = index.sparkSession.sparkContext.broadcast((items, rarest_places(items, counts, window)))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, places = query.value
        for ids, first, pairs in _blocks(batches, wanted, places, window):
            of, starts, ends = find_passages(pairs, wanted, window)
            text = np.searchsorted(first, starts, "right") - 1
            found = [ids.take(pa.array(text)), *(pa.array(x) for x in (wanted.ids[of], starts - first[text], ends - first[text]))]
            yield pa.RecordBatch.from_arrays(found, ["doc_id", "item_id", "first_word", "end_word"])

    return index.mapInArrow(look_up, "doc_id long, item_id long, first_word long, end_word long").distinct()


def near_places(items: Items, counts: np.ndarray, window: int, agree: int) -> np.ndarray:
    """Word places of the items of which each near match has at least one unchanged.

    A window may lack `window - agree` words. Those that the corpus lacks are among them;
    of the others, one more than may still be lacking are taken, the rarest first.
    """
    places = [np.zeros(0, np.int64)]
    for start, end in zip(items.first[:-1].tolist(), items.first[1:].tolist(), strict=True):
        width = min(window, end - start)
        rarity = counts[items.terms[start:end]]
        for low in range(end - start - width + 1):
            own = rarity[low : low + width]
            absent = int((own == 0).sum())
            starts = max(width - min(agree, width) - absent + 1, 0)
            places.append(start + low + np.argsort(own, kind="stable")[absent : absent + starts])
    return np.unique(np.concatenate(places))


def near_matches(index: DataFrame, items: Items, counts: np.ndarray, window: int = WINDOW, agree: int = AGREE) -> DataFrame:
    """Passages that have at least `agree` words of an item's window in their places.

    Finds passages in which single words were replaced: `doc_id, item_id, word`, where
    `word` is the document's word at which the item would begin (negative if before the
    document). Of an item shorter than `agree` words, all must be there. `counts` has
    the corpus occurrences of each lexicon term.
    """
    query = index.sparkSession.sparkContext.broadcast((items, near_places(items, counts, window, agree)))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, places = query.value
        for ids, first, pairs in _blocks(batches, wanted, places, window):
            hit = find_near(pairs, wanted, window, agree)
            of, text = pairs.of[hit], pairs.text[hit]
            own = pairs.place[hit] - window * (of + 1) - wanted.first[of]
            found = np.unique(np.stack([text, of, pairs.at[hit] - pairs.shift[hit] - first[text] - own]), axis=1)
            columns = [ids.take(pa.array(found[0])), pa.array(wanted.ids[found[1]]), pa.array(found[2])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "word"])

    return index.mapInArrow(look_up, "doc_id long, item_id long, word long").distinct()


def _portions(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's items, in portions that may be broadcast."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(total // ITEM_BYTES) + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield benchmark_items([(r[0], r[1]) for r in rows if r[0] is not None])


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, one_in: int = 20, agree: int | None = AGREE) -> DataFrame:
    """For each document: `doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near_items`.

    A document word is hit when it lies in an occurrence of `window` consecutive
    words of an item (or of a whole shorter item). A document is contaminated
    when at least one in `one_in` of its words is hit. Null and empty texts have no
    words and are clean; items without id or words match nothing; an empty
    benchmark hits nothing. Documents that share a `doc_id` are judged together.
    `n_near_items` counts the items of which a passage occurs with few words replaced,
    or with none (see `near_matches`); it doesn't decide whether a document is contaminated.
    Without `agree` such passages aren't looked for, and the column is missing.
    """
    hits, near = [], []
    for items in _portions(benchmark):
        index = staged(positional_index(docs, items.lexicon), "postings")
        seen = {r["term"]: r["n"] for r in term_counts(index).collect()}
        counts = np.array([seen.get(t, 0) for t in items.lexicon.view(np.int64).tolist()], np.int64)
        hits.append(search(index, items, counts, window))
        if agree:
            near.append(near_matches(index, items, counts, window, agree).select("doc_id", "item_id"))
        counted = index.select(F.inline(F.arrays_zip("doc_ids", "n_words"))).toDF("doc_id", "n_words")
    found = reduce(DataFrame.unionAll, hits)
    # Words that several stretches cover count once: a stretch adds what lies beyond the earlier ones' ends.
    earlier = Window.partitionBy("doc_id").orderBy("first_word", "end_word", "item_id").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.coalesce(F.max("end_word").over(earlier), F.lit(0)), F.col("first_word"))
    per_doc = (
        found.withColumn("added", F.greatest(F.col("end_word") - reached, F.lit(0)))
        .groupBy("doc_id")
        .agg(F.sum("added").alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    judged = (
        counted.groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"))
        .join(per_doc, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.size(items).cast("long").alias("n_items"),
            F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
            ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
        )
    )
    if not agree:
        return judged
    alike = reduce(DataFrame.unionAll, near).groupBy("doc_id").agg(F.count_distinct("item_id").alias("n_near"))
    n_near = F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near_items")
    return judged.join(alike, "doc_id", "left").select(*judged.columns, n_near)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the documents that hold benchmark passages.

    Each text is judged on its own, whatever its row's `doc_id`; null texts stay.
    """
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    found = contamination(docs.select(text.alias("doc_id"), "text"), benchmark, agree=None).where("contaminated")
    return docs.join(found.select(F.col("doc_id").alias("text_hash")), text == F.col("text_hash"), "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole `documents` table judged against the `benchmark` table."""
    return contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
