"""Benchmark passages compared with a plain look at every place, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random

from citytrace.llm.contamination import contamination

WINDOW, AGREE = 13, 10


def _texts() -> tuple[dict[int, list[str]], dict[int, list[str]]]:
    """Documents and items of few different words, where items occur whole, in part and with other words inside."""
    rng = random.Random(11)
    words = [f"w{k}" for k in range(30)]
    items = {i: rng.choices(words, k=rng.choice([3, 9, 12, 13, 20, 40])) for i in range(12)}
    docs = {}
    for d in range(60):
        text = rng.choices(words, k=rng.randrange(0, 60))
        for item in rng.sample(sorted(items), rng.randrange(3)):
            low = rng.randrange(len(items[item]))
            part = items[item][low if rng.random() < 0.4 else 0 :]
            text += [rng.choice([*words, "new"]) if rng.random() < rng.choice([0, 0.1, 0.25]) else w for w in part]
        docs[d] = text + rng.choices(words, k=rng.randrange(0, 9))
    return docs, items


def _expected(text: list[str], items: dict[int, list[str]]) -> tuple[int, int, str, bool, int]:
    hit, whole, near = set(), set(), set()
    for i, item in items.items():
        width = min(WINDOW, len(item))
        for begin in range(-len(item), len(text) + len(item)):
            same = [0 <= begin + k < len(text) and text[begin + k] == word for k, word in enumerate(item)]
            for low in range(len(item) - width + 1):
                agreed = sum(same[low : low + width])
                if agreed == width:
                    whole.add(i)
                    hit.update(range(begin + low, begin + low + width))
                if agreed >= min(AGREE, width):
                    near.add(i)
    digest = hashlib.sha256(",".join(sorted(map(str, whole))).encode()).hexdigest()
    return len(hit), len(whole), digest, bool(hit) and 20 * len(hit) >= len(text), len(near)


def test_passages_equal_a_look_at_every_place(spark):
    docs, items = _texts()
    rows = spark.createDataFrame([(d, " ".join(t)) for d, t in docs.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, "; ".join(t)) for i, t in items.items()], "item_id long, text string")
    found = {r.doc_id: r for r in contamination(rows, benchmark).collect()}
    assert found.keys() == docs.keys()
    more = 0
    for d, text in docs.items():
        r = found[d]
        assert (r.n_hit, r.n_items, r.items_sha256, r.contaminated, r.n_near_items) == _expected(text, items)
        more += r.n_near_items > r.n_items
    assert more > 3
