"""Field-splitting and text-cleaning expressions for delimited landed lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def fields(line: Column, sep: str = ",", trim: bool = False, drop_trailing_empty: bool = False) -> Column:
    """Array of the line's fields, as landed by default.

    With `drop_trailing_empty`, empty fields at the end do not count. With `trim`,
    each field is trimmed by the split pattern itself, so no per-element lambda is
    needed and the expression stays in generated code.
    """
    esc = re.escape(sep)
    body = F.trim(line) if trim else line
    if drop_trailing_empty:
        body = F.regexp_replace(body, rf"(\s*{esc}\s*)+$" if trim else rf"({esc})+$", "")
    pattern = rf"\s*{esc}\s*" if trim else esc
    return F.split(body, pattern, -1)


def fence(df):
    """Materialises computed columns so later filters reference them instead of
    re-evaluating their expressions (the optimizer inlines column expressions
    into pushed-down filters). A one-row `inline` per input row is the barrier.

    Filter fenced rows on one precomputed flag or a simple expression of the
    materialised columns: a long conjunction of null tests over generated
    columns makes the optimizer's constraint inference very slow."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def field(arr: Column, i: int) -> Column:
    """The i-th field (0-based), null when the array is shorter."""
    return F.get(arr, i)


def blank(c: Column) -> Column:
    """True for null or empty-after-trim text."""
    return c.isNull() | (F.trim(c) == "")


def blank_or_null_text(c: Column) -> Column:
    """True for null, empty text or the literal text `null`."""
    return blank(c) | (F.lower(F.trim(c)) == "null")


def code_book(c: Column, book: dict, default=None) -> Column:
    """Looks a label up in a small fixed code book (a map literal)."""
    m = F.create_map(*[x for k, v in book.items() for x in (F.lit(k), F.lit(v))])
    out = F.try_element_at(m, c)
    return F.coalesce(out, F.lit(default)) if default is not None else out


def pad_left_keep(c: Column, n: int, pad: str = "0") -> Column:
    """Left-pads to n characters without ever truncating a longer text."""
    return F.when(F.length(c) >= n, c).otherwise(F.lpad(c, n, pad))
