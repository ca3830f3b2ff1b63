"""Plate and card pseudonyms.

Three styles are in use: the full lowercase hex MD5 of the UTF-8 text, its
characters 9-24 (16 hex characters), and a structured form
`<first two characters>_<D|O>_<16 hex>` where D marks an 8-character plate.
An optional secret salt is prepended before hashing; without one the hash is a
pseudonym, not anonymisation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_full(c: Column, salt: str | None = None) -> Column:
    return F.md5(F.concat(F.lit(salt), c) if salt else c)


def md5_16(c: Column, salt: str | None = None) -> Column:
    return F.substring(md5_full(c, salt), 9, 16)


def structured(c: Column, salt: str | None = None) -> Column:
    kind = F.when(F.char_length(c) == 8, F.lit("_D_")).otherwise(F.lit("_O_"))
    return F.when(F.char_length(c) < 3, F.lit("")).otherwise(
        F.concat(F.substring(c, 1, 2), kind, md5_16(c, salt))
    )


def plate_prefix(c: Column) -> Column:
    """First two characters of a plate (province and city letter)."""
    return F.substring(c, 1, 2)
