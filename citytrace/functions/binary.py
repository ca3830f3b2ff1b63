"""Reading fixed-offset little-endian fields from binary columns.

Offsets are 0-based byte positions as in device specifications. Everything is
built from `substring`, `hex`, `conv` and arithmetic, so decoding runs in
generated JVM code with no Python per frame.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _byte_hex(b: Column, pos: Column | int) -> Column:
    p = pos if isinstance(pos, Column) else F.lit(pos)
    return F.hex(F.substring(b, p + 1, F.lit(1)))


def uint_le(b: Column, offset: Column | int, length: int) -> Column:
    """Unsigned little-endian integer of `length` bytes at `offset` (bigint)."""
    off = offset if isinstance(offset, Column) else F.lit(offset)
    hexes = [_byte_hex(b, off + i) for i in reversed(range(length))]
    return F.conv(F.concat(*hexes), 16, 10).cast("bigint")


def byte_at(b: Column, offset: Column | int) -> Column:
    return uint_le(b, offset, 1).cast("int")


def float32_le(b: Column, offset: Column | int) -> Column:
    """IEEE-754 single-precision value at `offset`, as double."""
    bits = uint_le(b, offset, 4)
    sign = F.when(F.shiftright(bits, 31) == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    exp = F.shiftright(bits, 23).bitwiseAND(0xFF)
    mant = bits.bitwiseAND(0x7FFFFF).cast("double")
    normal = sign * (F.lit(1.0) + mant / float(1 << 23)) * F.pow(F.lit(2.0), (exp - 127).cast("double"))
    subnormal = sign * (mant / float(1 << 23)) * F.pow(F.lit(2.0), F.lit(-126.0))
    special = F.when(mant == 0, sign * F.lit(float("inf"))).otherwise(F.lit(float("nan")))
    return F.when(exp == 0, subnormal).when(exp == 255, special).otherwise(normal)


def text_at(b: Column, offset: Column | int, length: int) -> Column:
    """Text field with NUL padding and spaces removed."""
    off = offset if isinstance(offset, Column) else F.lit(offset)
    raw = F.decode(F.substring(b, off + 1, F.lit(length)), "UTF-8")
    return F.regexp_replace(raw, "[\\x00 ]", "")


def bcd_digits(b: Column, offset: Column | int, length: int) -> Column:
    """Packed BCD digits as text (two digits per byte)."""
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return F.hex(F.substring(b, off + 1, F.lit(length)))
