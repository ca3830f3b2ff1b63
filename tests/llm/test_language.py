"""Context trees of many languages, made up of random words for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from citytrace.llm import language


def _speak(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(rng.choices(words, k=n))


def test_every_language_is_learned(spark):
    rng = random.Random(2)
    tongues = {f"x{k:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(12)] for k in range(230)}
    taught = spark.createDataFrame([(_speak(rng, w, 60), lang) for lang, w in tongues.items()], "text string, lang string")
    trees = language.train(taught)
    assert trees.langs == sorted(tongues)
    asked = [(k, _speak(rng, w, 15)) for k, w in enumerate(tongues.values())]
    found = language.identify(spark.createDataFrame(asked, "doc_id long, text string"), trees).collect()
    assert {r.doc_id: r.lang_pred for r in found} == dict(enumerate(tongues))


def test_code_lengths_equal_a_count_by_hand(spark):
    text = "abracadabra abba"
    trees = language.train(spark.createDataFrame([(text, "aa")], "text string, lang string"))
    padded = "\0\0\0" + text

    def bits(gram: str) -> float:
        spent = 0.0
        for k in range(3, -1, -1):
            after = Counter(padded[i] for i in range(3, len(padded)) if padded[i - k : i] == gram[3 - k : 3])
            if after[gram[3]]:
                return spent + math.log2((after.total() + len(after)) / after[gram[3]])
            if after:
                spent += math.log2((after.total() + len(after)) / len(after))
        return spent + 8

    for asked in ("abra", "cada", "abrz", "zzza", "zzzz", "\0\0\0a"):
        code = np.frombuffer(asked[::-1].encode(), "<u4")  # the byte to code comes lowest
        assert trees.code_lengths(code)[0, 0] == pytest.approx(bits(asked))


def test_rare_grams_that_are_left_out_still_count_in_their_contexts(spark):
    taught = spark.createDataFrame([("ab" * 50 + "acadae", "aa")], "text string, lang string")
    small, whole = language.train(taught, contexts=3), language.train(taught)
    a = np.array([ord("a")], np.uint32)
    assert len(small.counts[1].keys) <= 3 < len(whole.counts[1].keys)
    assert small.totals[1].rows(a, 1) == whole.totals[1].rows(a, 1) and small.followers[1].rows(a, 1) == 4
