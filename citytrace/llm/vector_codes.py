"""Short codes for vectors: each part is replaced by its nearest codebook entry.

A vector is cut into equal parts, and each part position has a codebook of its own,
fitted over all vectors. Everything is done on integers, so every cluster and every
order of the rows gives the same codes.

Parts and entries are compared after an integer Walsh-Hadamard transform. It keeps
squared distances, up to the factor of its size, and gathers most of a distance in
its first coefficients, which change sign least often. Entries whose distance so far
exceeds a full one are left out of the remaining coefficients.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096

VALUES_AT_ONCE = 1 << 20
"""Components that a task holds as integers at a time."""

_LIMB = 32
_SAFE = 1 << 30
"""Largest product of transform size and component whose squared distances fit in 64 bits."""


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The transform of each row in natural order; the row length is a power of two."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(-1, size // (2 * half), 2, half)
        first, second = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([first + second, first - second], axis=2).reshape(-1, size)
        half *= 2
    return rows


@cache
def sequency_order(size: int) -> np.ndarray:
    """The coefficients by the number of sign changes of their basis function."""
    basis = walsh_hadamard(np.eye(size, dtype=np.int64))
    return np.argsort((np.diff(basis, axis=0) != 0).sum(axis=0), kind="stable")


def coefficients(parts: np.ndarray) -> np.ndarray:
    """Zero-padded and transformed rows, in sequency order; one row for each coefficient."""
    size = 1 << max(parts.shape[1] - 1, 0).bit_length()
    padded = np.zeros((len(parts), size), parts.dtype)
    padded[:, : parts.shape[1]] = parts
    return walsh_hadamard(padded).T[sequency_order(size)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part its nearest entry, the first of equally near ones, and their squared distance."""
    x, c = coefficients(parts), coefficients(entries)
    so_far = (x[0][:, None] - c[0]) ** 2
    guess = so_far.argmin(axis=1)
    limit = ((x - c[:, guess]) ** 2).sum(axis=0)
    row, entry = np.nonzero(so_far <= limit[:, None])
    distance = so_far[row, entry]
    for x_k, c_k in zip(x[1:], c[1:], strict=True):
        distance = distance + (x_k[row] - c_k[entry]) ** 2
        open_pairs = distance <= limit[row]
        row, entry, distance = row[open_pairs], entry[open_pairs], distance[open_pairs]
    # The guess itself always remains, so each part has a run of pairs, ordered by entry.
    least = np.minimum.reduceat(distance, np.flatnonzero(np.diff(row, prepend=-1)))
    row, entry = (a[distance == least[row]] for a in (row, entry))
    return entry[np.flatnonzero(np.diff(row, prepend=-1))], least // len(x)


def padded(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors of a list column as rows, with zeros up to `width`."""
    values = np.zeros((len(vectors), width))
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return values


def scaled(values: np.ndarray) -> np.ndarray:
    """floor(SCALE * value): 64-bit integers where all squared distances fit in them, else Python's own."""
    if np.abs(values).max(initial=0) * SCALE * 2 * values.shape[1] < _SAFE:
        return np.floor(values * SCALE).astype(np.int64)
    exact = [int(v) * SCALE if abs(v) >= 2**52 else math.floor(v * SCALE) for v in values.ravel().tolist()]
    return np.array(exact, object).reshape(values.shape)


def _limbs(value: int) -> Iterator[tuple[int, int]]:
    """The value's digits to the base 2**32, the last one signed, so that Spark can add up any integers."""
    place = 0
    while not -(1 << _LIMB) < value < 1 << _LIMB:
        yield place, value & ((1 << _LIMB) - 1)
        value, place = value >> _LIMB, place + 1
    yield place, value


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose `embedding` is there and has only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite)


class Codebooks:
    """The entries of each part position: integers, position by entry by component."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """SHA-256 of all components in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def assign(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """A few vectors at a time: their integer parts, nearest entries and squared distances, by position."""
        positions, _, length = self.entries.shape
        step = max(VALUES_AT_ONCE // max(self.width, 1), 1)
        for start in range(0, len(column), step):
            rows = column.slice(start, step)
            values = scaled(padded(rows, self.width))
            parts = values.reshape(len(rows), positions, length).transpose(1, 0, 2)
            entries = self.entries
            if parts.dtype == object or np.abs(entries).max(initial=0) * 2 * self.width >= _SAFE:
                parts, entries = parts.astype(object), entries.astype(object)
            found = [nearest_entries(p, e) for p, e in zip(parts, entries, strict=True)]
            yield parts, np.array([f[0] for f in found]), np.array([f[1] for f in found])


def _part_sums(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Per position, entry and component, the sum of the assigned parts in limbs; component -1 counts them."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions, entries, length = books.entries.shape
        sums = np.zeros((positions, entries, length + 1), object)
        for batch in batches:
            for parts, nearest, _ in books.assign(batch.column(0)):
                for p, e in np.ndindex(positions, entries):
                    chosen = parts[p][nearest[p] == e]
                    sums[p, e, :length] += chosen.sum(axis=0)
                    sums[p, e, length] += len(chosen)
        rows = [(*at, *limb) for at, value in np.ndenumerate(sums) if sums[at[0], at[1], length] for limb in _limbs(int(value))]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["position", "entry", "component", "place", "value"])

    sums = vectors.select("embedding").mapInArrow(add_up, "position long, entry long, component long, place long, value long")
    return sums.groupBy("position", "entry", "component", "place").agg(F.sum("value").alias("value"))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks fitted over all usable vectors, or None where there is none.

    They start as the parts of the vectors with the smallest `vec_id`. Each round moves
    every entry to the rounded-down mean of the parts nearest to it; an entry without parts
    stays. With fewer vectors than `entries`, there are fewer entries. The driver gets
    sums for each entry only.
    """
    usable = usable_vectors(vectors)
    longest = usable.agg(F.max(F.size("embedding"))).first()[0]
    if longest is None:
        return None
    length = max(-(-longest // parts), 1)
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).collect()
    values = scaled(padded(pa.array([r.embedding for r in first], pa.list_(pa.float64())), parts * length))
    books = Codebooks(values.reshape(-1, parts, length).transpose(1, 0, 2))
    for _ in range(rounds):
        sums = np.zeros((parts, len(first), length + 1), object)
        for position, entry, component, place, value in _part_sums(usable, books).collect():
            sums[position, entry, component] += value << (_LIMB * place)
        moved = books.entries.astype(object)
        used = sums[:, :, length] > 0
        moved[used] = sums[used][:, :length] // sums[used][:, length:]
        small = np.abs(moved).max() * 2 * books.width < _SAFE
        books = Codebooks(moved.astype(np.int64) if small else moved)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """For each usable vector: `vec_id, label, code, error`.

    `code` has a byte for each part, `error` is the squared distance between the vector's
    integers and those its code stands for; null if it exceeds 64 bits.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for _, nearest, distances in books.assign(batch.column(2)):
                codes = [row.tobytes() for row in nearest.T.astype(np.uint8)]
                errors = [e if e < 1 << 63 else None for e in distances.astype(object).sum(axis=0)]
                own = [batch.column(k).slice(start, len(codes)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(codes, pa.binary()), pa.array(errors, pa.int64())], ["vec_id", "label", "code", "error"])
                start += len(codes)

    rows = usable_vectors(vectors).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    return rows.mapInArrow(encode, "vec_id long, label long, code binary, error long")


def compress(vectors: DataFrame) -> DataFrame:
    """Codes of `vectors`: `vec_id, code, error, label_error, codebooks_sha256`.

    `code` is hexadecimal. `label_error` adds up the errors of equal labels, null being
    one of them. Vectors that are null or hold null or non-finite components are left
    out. Shorter vectors count as if zeros followed, so that all parts are equally long.
    Repeated rows and null ids give a row each, an empty table an empty result. Other
    columns are ignored.
    """
    books = fit_codebooks(vectors)
    if books is None:
        return vectors.sparkSession.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    codes = encode_vectors(vectors, books)
    totals = codes.groupBy("label").agg(F.try_sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(books.digest()).alias("codebooks_sha256"),
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the whole `embeddings` table."""
    return compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
