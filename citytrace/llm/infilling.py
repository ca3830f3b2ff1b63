"""Fill-in-the-middle training texts: a document's middle is moved behind its ends.

A text is a row of units, such as lines. One match of the repeated unit over the whole
text keeps every repetition, so the places of all unit ends come from the match itself.
Which units form the middle depends on the document's id alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINES = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")

CHARS_AT_ONCE = 1 << 24
"""Output characters after which a task hands over its rows."""


@dataclass(frozen=True)
class Infilling:
    """How texts are cut and written.

    `rate` percent of the documents are transformed, and of these `suffix_first` percent
    have their suffix before their prefix. Another `seed` gives other cuts.
    """

    unit: str = LINES
    seed: int = 7
    rate: int = 100
    suffix_first: int = 50

    def draws(self, doc_id: int | None) -> list[int]:
        """Four numbers below 2**32 that belong to the document; a null id counts as empty."""
        digest = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]

    def apply(self, doc_id: int | None, text: str) -> tuple[int, str, int | None, int | None, str]:
        """Number of units, form, characters of prefix and middle, and the new text."""
        # Possessive, as a unit never has to be given back.
        match = regex.fullmatch(f"({self.unit})*+", text)
        ends = [0, *match.ends(1)]
        n = len(ends) - 1
        one, two, share, order = self.draws(doc_id)
        if not text or any(m in text for m in MARKERS) or share % 100 >= self.rate:
            return n, "plain", None, None, text
        start, end = sorted((ends[one % (n + 1)], ends[two % (n + 1)]))
        prefix, middle, suffix = text[:start], text[start:end], text[end:]
        if order % 100 < self.suffix_first:
            return n, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        return n, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def infilling_texts(docs: DataFrame, how: Infilling = Infilling()) -> DataFrame:
    """For each row: `doc_id, n, form, prefix_chars, middle_chars, output`.

    `form` is `psm` or `spm`, after the order of prefix, suffix and middle, or `plain`
    where the text stays as it is: it is null or empty, spells out a marker, or was not
    drawn. Null gives an empty output. Repeated rows and null ids give a row each. Other
    columns are ignored.
    """
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, chars = [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                rows.append((doc_id.as_py(), *how.apply(doc_id.as_py(), text.as_py() or "")))
                chars += len(rows[-1][-1])
                if chars > CHARS_AT_ONCE:
                    yield batch_of(rows)
                    rows, chars = [], 0
            if rows:
                yield batch_of(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        transform, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: Column, form: Column) -> Column:
    """The original text of a transformed one."""
    part = F.split(output, "|".join(MARKERS), -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )


def infilling_digests(docs: DataFrame) -> DataFrame:
    """The transformation with digests of the new and the restored text instead of the text itself."""
    return infilling_texts(docs).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle digests of the whole `documents` table."""
    return infilling_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
