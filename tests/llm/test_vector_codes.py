"""Vector codes against plain integer arithmetic on small vectors."""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction

import numpy as np
import pytest

from citytrace.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label long, code string, position long"


def plain_codes(rows: list[tuple], parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[dict, str]:
    """Code and error by vector id, and the codebooks' digest, one vector and entry at a time."""
    kept = sorted(r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1]))
    length = -(-max(len(r[1]) for r in kept) // parts)
    whole = {r[0]: [math.floor(Fraction(x) * 4096) for x in r[1]] + [0] * (parts * length - len(r[1])) for r in kept}
    cut = {i: [v[p * length : (p + 1) * length] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[r[0]][p] for r in kept[:entries]] for p in range(parts)]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            near: dict[int, list] = {}
            for v in cut.values():
                near.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for k, members in near.items():
                book[k] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, digest


def random_rows(width: int, n: int = 60, size: float = 1.0) -> list[tuple]:
    values = np.random.default_rng(width).normal(0, size, (n, width))
    return [(i * 7 % n, v.tolist(), i % 3 or None, "own", i) for i, v in enumerate(values)]


ODD = [
    (100, None, 1, "", 0),
    (101, [0.5, None] * 8, 1, "", 0),
    (102, [float("nan")] * 16, None, "", 0),
    (103, [float("-inf")] * 16, None, "", 0),
    (104, [0.0] * 16, 2, "", 0),
    (105, [0.0] * 16, 2, "", 0),
    (106, [], 2, "", 0),
    (107, [-1e-9] * 5, None, "", 0),
]


@pytest.mark.parametrize("rows", [random_rows(16), random_rows(24) + ODD, random_rows(16, 20, 1e18) + ODD, ODD], ids=["plain", "odd", "huge", "few"])
def test_codes_equal_plain_arithmetic(spark, rows):
    got = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    expected, digest = plain_codes(rows)
    assert {r.vec_id: r.code for r in got} == {i: code for i, (code, _) in expected.items()}
    assert {r.codebooks_sha256 for r in got} == {digest}
    fits = {i: e if e < 2**63 else None for i, (_, e) in expected.items()}
    assert {r.vec_id: r.error for r in got} == fits
    labels = {r[0]: r[2] for r in rows}
    if None not in fits.values():
        assert all(r.label_error == sum(e for i, e in fits.items() if labels[i] == labels[r.vec_id]) for r in got)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, [0.25] * 8, 1, "", 0)] * 3 + [(None, [0.5] * 8, None, "", 0)]
    got = vector_codes.compress(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.error) for r in got) == [(0, 0), (1, 0), (1, 0), (1, 0)]


def test_nothing_to_encode(spark):
    assert vector_codes.compress(spark.createDataFrame(ODD[:4], SCHEMA)).count() == 0
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA)).columns[0] == "vec_id"


def test_transform_keeps_distances_and_orders_by_sign_changes():
    parts = np.random.default_rng(5).integers(-99, 99, (7, 5))
    transformed = vector_codes.coefficients(parts)
    assert len(transformed) == 8
    assert ((transformed**2).sum(axis=0) == 8 * (parts**2).sum(axis=1)).all()
    basis = vector_codes.coefficients(np.eye(8, dtype=np.int64))
    assert [(np.diff(row) != 0).sum() for row in basis] == list(range(8))
