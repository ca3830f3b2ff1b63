"""The preparation pipeline on small made-up texts, with shared and missing ids."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

import corpus_pipeline
from citytrace.llm import contamination, language, similarity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the quick brown fox jumps over a lazy dog while seven small birds sing in old green trees near our house today".split()


def prose(seed: int, n: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def documents(spark, *rows):
    return spark.createDataFrame([(i, text, "en", "own", 0) for i, text in rows], SCHEMA)


def texts(df):
    return sorted(r.text or "" for r in df.collect())


# An id of the part of the corpus that languages are not learned from.
UNLEARNED = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 3 == 1)


@pytest.mark.parametrize("same_id", [None, UNLEARNED])
def test_stages_judge_rows_by_their_text(spark, same_id):
    clean, passage = prose(1), prose(2, 40)
    near = clean + " " + prose(3, 3)
    noise = "Ж" + "".join(map(chr, np.random.default_rng(4).integers(0x4E00, 0x9F00, 80)))
    learned = [(100 + k, prose(10 + k)) for k in range(12)]
    docs = documents(spark, *learned, (same_id, clean), (same_id, "1234"), (same_id, None), (same_id, noise))
    kept = language.drop_unidentified(docs)
    assert kept.columns == docs.columns and texts(kept) == sorted([clean, *(t for _, t in learned)])

    docs = documents(spark, (same_id, clean), (same_id, near), (same_id, passage), (same_id, None))
    kept = texts(similarity.drop_near_copies(docs))
    assert len(kept) == 3 and passage in kept and "" in kept

    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = contamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and texts(kept) == sorted(["", clean, near])


def test_the_smallest_id_of_near_copies_stays(spark):
    docs = documents(spark, (5, prose(1) + " one"), (3, prose(1) + " two"), (None, prose(1) + " three"), (9, prose(2)))
    assert sorted(r.doc_id for r in similarity.drop_near_copies(docs).collect()) == [3, 9]


def test_whole_pipeline(spark, scratch_dir):
    base = {k: prose(k) for k in range(1, 9)}
    rows = [(k, t) for k, t in base.items()]
    rows += [(20, base[1]), (21, base[2].replace(" ", "\t", 3)), (22, base[3] + " tail"), (23, prose(50, 40)), (24, None), (25, "12 34")]
    documents(spark, *rows).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, prose(50, 40))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()) == list(base)
