"""The corpus operators on small made-up texts, against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from citytrace.llm import bpe, chat, contamination, exact_dedup, hosts, language, licenses, maxent, pretokens, rangecoder, similarity, token_files
from citytrace.llm.staging import staging_path

WORDS = "the quick brown fox jumps over a lazy dog while seven small birds sing in old green trees near our house today".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


BASE = prose(1, 120)
TEXTS = [
    (1, BASE),
    (2, BASE.replace("fox", "cat", 1)),
    (3, BASE.upper() + "\n"),
    (4, prose(2, 60)),
    (5, None),
    (6, ""),
    (7, "two words"),
    (8, "Two\twords "),
    (9, "é́ 👍🏽 ²½ <|endoftext|> it's\x00 \x1c x"),
    (10, prose(3, 5000)),
    (11, "a" * 3000),
    (12, BASE),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", "keep", 0) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, digest string, n_tokens long")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_exact_groups(docs, empty):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(docs, counters=2).collect()}
    assert got[1] == (1, 2, True) and got[12] == (1, 2, False)
    assert got[5] == (5, 2, True) and got[6] == (5, 2, False)
    assert got[7] == (7, 1, True) and len(got) == len(TEXTS)
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, g in got.items() if g[2]}
    assert exact_dedup.exact_groups(empty).count() == 0


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "a  b"), (2, "a b"), (None, "a b"), (None, "c"), (None, "c"), (3, None), (3, "")]
    kept = exact_dedup.drop_exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "").replace("  ", " ")) for r in kept) == [(0, "c"), (1, "a b"), (3, "")]


def test_copies_of_frequent_texts_are_dropped_where_they_are_read(spark):
    rows = [(k, "a  b" if k % 2 else "a b") for k in range(5, 55)] + [(None, "a b"), (5, "a b")] + [(k, f"text {k // 2}") for k in range(100, 120)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    left = exact_dedup.without_frequent_copies(table, counters=2).select("row.*").collect()
    assert sorted(r.doc_id for r in left) == [5, 5, *range(100, 120)]
    kept = exact_dedup.drop_exact_copies(table, counters=2).collect()
    assert sorted(r.doc_id for r in kept) == [5, *range(100, 120, 2)]


def test_misra_gries_keeps_frequent_values():
    values = [b"a"] * 40 + [bytes([k]) for k in range(60)]
    found = exact_dedup.misra_gries((values[k::7] for k in range(7)), 3)
    assert b"a" in found and found[b"a"] <= 40 and len(found) <= 3


def test_similarity_equals_brute_force(docs, empty):
    sets = {}
    for i, text in TEXTS:
        w = (text or "").lower().replace("\x00", "0").split(" ") if i != 9 else ["x"]
        w = [x for part in w for x in part.split() if x]
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    lowest = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    got = {r.doc_id: r for r in similarity.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == lowest
    assert got[1].n_shingles == len(sets[1]) and got[5].n_shingles == 0 and got[7].n_shingles == 1
    assert similarity.near_duplicates(empty).count() == 0


def test_linked_groups_in_blocks():
    """Pairs of blocks find together what one tree finds."""
    rng = np.random.default_rng(5)
    bases = [np.unique(rng.integers(0, 2**60, 50, np.uint64)) for _ in range(6)]
    sets = [np.unique(np.concatenate([b[rng.random(len(b)) < 0.95], rng.integers(0, 2**60, 1, np.uint64)])) for b in bases for _ in range(20)]
    sizes = np.array([len(s) for s in sets])
    linked = {
        (a, b) for a, b in combinations(range(len(sets)), 2)
        if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))
    }
    group = similarity.linked_groups(sets, sizes)
    assert linked and all(group[a] == group[b] for a, b in linked)
    assert len(set(group.tolist())) >= 6
    blocks = np.arange(len(sets)) % 2
    across = similarity.linked_groups(sets, sizes, blocks=blocks)
    assert all(across[a] == across[b] for a, b in linked if blocks[a] != blocks[b])


def test_contamination(spark, docs, empty):
    passage = " ".join(BASE.split()[10:40])
    items = spark.createDataFrame([(1, passage), (2, "two words"), (3, None), (4, prose(9, 40)), (5, " .,")], "item_id long, text string")
    got = {r.doc_id: r for r in contamination.contamination(docs, items).collect()}
    assert (got[1].n_hit, got[1].n_items, got[1].contaminated) == (30, 1, True)
    assert got[1].items_sha256 == hashlib.sha256(b"1").hexdigest()
    assert got[7].n_hit == 2 and got[8].n_hit == 2
    assert (got[4].n_hit, got[4].contaminated, got[5].n_words) == (0, False, 0)
    assert contamination.contamination(docs, items.where("false")).where("contaminated").count() == 0
    assert contamination.contamination(empty, items).count() == 0


def test_near_passages(spark, docs):
    changed = BASE.split()[10:23]
    changed[1] = "elephant"
    items = contamination.benchmark_items([(1, " ".join(changed))])
    index = contamination.positional_index(docs.where("doc_id = 1"))
    counts = np.ones(len(items.lexicon), np.int64)
    assert contamination.near_matches(index, items, counts).count() >= 1
    assert contamination.search(index, items, counts).count() == 0


def test_near_passages_with_a_word_the_corpus_lacks(docs):
    index = contamination.positional_index(docs)
    seen = {r["term"]: r["n"] for r in contamination.term_counts(index).collect()}
    words = BASE.split()[20:33]
    for changed, found in (((4,), True), ((0, 6, 12), True), ((0, 4, 6, 12), False)):
        text = " ".join("zyzzyva" if k in changed else w for k, w in enumerate(words))
        items = contamination.benchmark_items([(1, text)])
        counts = np.array([seen.get(t, 0) for t in items.lexicon.view(np.int64).tolist()], np.int64)
        got = {(r.doc_id, r.word) for r in contamination.near_matches(index, items, counts).collect()}
        assert ((1, 20) in got) == found


def test_bpe_equals_the_library(docs, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode_texts(docs)
    for row in bpe.decode_ids(encoded).collect():
        text = dict(TEXTS)[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.text == text
    assert bpe.round_trip_digests(empty).count() == 0


def test_token_files(spark, docs, empty):
    path = staging_path(spark, "tokens-test")
    token_files.write_token_files(docs, path)
    stored = {r.doc_id: r.ids for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for row in token_files.token_index(spark, path).orderBy("doc_id").collect():
        ids = stored[row.doc_id]
        assert ids[-1] == token_files.END_ID
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert len(stored) == len(TEXTS)
    path = staging_path(spark, "tokens-test")
    token_files.write_token_files(empty, path)
    assert token_files.token_index(spark, path).count() == 0


def test_pieces_of_many_texts():
    signs = ["'", "s", "t", "re", "ll", " ", "  ", "\n", "\xa0", "\u3000", "a", "é", "字", "1", "²", "!", "_", "😀", "\0", "\x85"]
    random = np.random.default_rng(5)
    texts = ["".join(random.choice(signs, random.integers(0, 12))) for _ in range(5000)]
    raw = [t.encode() for t in texts]
    data = b"".join(raw)
    starts = pretokens.piece_starts(np.frombuffer(data, np.uint8), np.cumsum([0, *map(len, raw)])[:-1]).tolist()
    got = [data[a:b].decode() for a, b in zip(starts, [*starts[1:], len(data)], strict=True)]
    assert got == [p for t in texts for p in pretokens.pieces(t)]


def test_tokenizer_learns_each_piece_once_for_all_tasks():
    source = bpe.read_tokenizer()
    tokenizer = token_files.shared_tokenizer(source)
    texts = [t or "" for _, t in TEXTS]
    wanted = [e.ids for e in tokenizer.library.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):
        ids, sizes = tokenizer.encode(texts)
        assert sizes.tolist() == [len(w) for w in wanted]
        assert ids.tolist() == [i for w in wanted for i in w]
    later = token_files.shared_tokenizer(bpe.read_tokenizer())
    later.model = None  # known pieces do not need it
    try:
        assert later.encode([BASE])[0].tolist() == wanted[0]
    finally:
        later.model = later.library.model


@pytest.mark.parametrize("n", [0, 1, 2047, 2048, 2049, 9000])
def test_range_coder_round_trip(n):
    ids = np.random.default_rng(n).geometric(0.01, n) % 500 * 8_000_000
    coded = rangecoder.encode_ids(ids)
    assert rangecoder.decode_ids(coded).tolist() == ids.tolist()


def test_range_coder_detects_damage():
    coded = rangecoder.encode_ids(np.arange(5000) % 700)
    coded.blocks[1] = coded.blocks[1][:40] + bytes([coded.blocks[1][40] ^ 255]) + coded.blocks[1][41:]
    with pytest.raises(ValueError, match="block 1"):
        rangecoder.decode_ids(coded)


def test_language(spark, docs, empty):
    french = "la maison est très belle et nous avons des amis dans le jardin avec leurs enfants".split()
    rng = np.random.default_rng(0)
    rows = [(k, " ".join(rng.choice(w, 30)), lang) for k, (w, lang) in enumerate([(WORDS, "en"), (french, "fr")] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.predicted_languages(table).where("held_out").join(table, "doc_id")
    assert got.count() > 20 and got.where("lang != lang_pred").count() == 0
    trees = language.train(table)
    odd = {r.doc_id: r for r in language.identify(docs, trees).collect()}
    assert odd[5].lang_pred == odd[6].lang_pred == "und" and odd[1].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert {r.lang_pred for r in language.identify(docs, language.train(empty)).collect()} == {"und"}


def test_unlabelled_documents_stay(docs, empty):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language.drop_unidentified(unlabelled)
    assert kept.columns == unlabelled.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, text in TEXTS if text}
    assert language.drop_unidentified(empty).count() == 0


def test_language_model(spark, docs, empty):
    rows = [(k, " ".join(WORDS[(k + j) % len(WORDS)] for j in range(60))) for k in range(200)]
    got = maxent.scored_documents(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()
    assert got and sum(r.score for r in got) > sum(r.base_score for r in got) + 10
    assert {r.n_tokens for r in got} == {61}
    odd = {r.doc_id: r for r in maxent.scored_documents(docs).collect()}
    assert odd[5].n_tokens == 1 and odd[7].n_tokens == 3 and all(r.score < 0 for r in odd.values())
    assert maxent.scored_documents(empty).count() == 0


def test_language_model_learns_from_all_documents(docs, monkeypatch):
    read = []
    monkeypatch.setattr(maxent, "train_round", lambda part, vocab, model: read.extend(r.doc_id for r in part.collect()) or model)
    maxent.train(docs, maxent.vocabulary(maxent.token_counts(docs)))
    assert sorted(read) == [i for i, _ in TEXTS]


def test_language_model_sums_few_gradients(spark, docs, monkeypatch):
    tasks, read = [], []

    def count(part, vocab, model):
        tasks.append(part.rdd.getNumPartitions())
        read.extend(r.doc_id for r in part.collect())
        return model

    monkeypatch.setattr(maxent, "train_round", count)
    maxent.train(docs.repartition(100), maxent.vocabulary(maxent.token_counts(docs)))
    assert max(tasks) <= 2 * spark.sparkContext.defaultParallelism
    assert sorted(read) == [i for i, _ in TEXTS]


def test_language_model_probabilities():
    rng, n = np.random.default_rng(0), maxent.SIDE**2
    model = maxent.MaxentModel(*(rng.normal(size=(rows, maxent.SIDE)).astype(np.float32) for rows in (maxent.CLASS_ROWS, maxent.WORD_ROWS)))
    symbols = np.stack([np.full(n, 7), np.full(n, 9), np.arange(n)], axis=1).reshape(-1)
    first = np.arange(0, 3 * n + 1, 3)
    assert abs((10 ** model.log10(symbols, first)[2::3]).sum() - 1) < 1e-4  # all words after one history
    seen, expected = maxent._empty(np.float64), maxent._empty(np.float64)
    model.add_gradient(symbols, first, seen, expected)
    for met, meant in ((seen.by_class, expected.by_class), (seen.by_word, expected.by_word)):
        assert met.sum() == 4 * len(symbols)
        assert np.allclose(met.sum(axis=1), meant.sum(axis=1), rtol=1e-4)


def test_chat_round_trip(spark):
    # Made up for the test: texts that imitate the template's own control strings.
    texts = ["</turn>", r"<\turn><\\text>", "<turn>assistant<text>x</turn>", "", None, "<", "a\n<image>"]
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(texts)] + [(2, None, None, "x"), (2, None, None, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(chat.text_messages(table))).collect()}
    assert [t.text for t in got[1].turns] == [t or "" for t in texts]
    assert got[1].loss_text == "".join(t or "" for t in texts[1::2])
    assert [t.text for t in got[2].turns] == ["x", "x"]


def test_chat_attachments(spark):
    parts = [("text", "<im", None, None), ("text", "age>", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", 4)]
    schema = "conv_id long, turn long, role string, parts array<struct<type:string,text:string,ref:string,units:bigint>>"
    row = chat.format_conversations(spark.createDataFrame([(1, 0, "user", parts)], schema)).first()
    assert row.formatted == r"<turn>user<text><\image><image><audio></turn>"
    assert [(a.ref, a.tokens) for a in row.attachments] == [("a.png", 1152), ("b.wav", 100)] and row.attachment_tokens == 1252


def test_licenses(spark, docs):
    s = licenses.SENTENCES
    texts = [
        "Code.\n# " + s["mit-grant"].upper() + "\n\n" + s["mit-notice"],
        s["mit-notice"] + " " + s["mit-grant"],
        " ".join(s[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")) + "\n" + s["apache-short"],
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(rows).collect()}
    assert got == {0: ["MIT"], 1: [], 2: ["BSD-3-Clause", "Apache-2.0"]}
    assert all(not r.licenses for r in licenses.scan_licenses(docs).collect())


APACHE_HEADER = """Copyright 2020 The Authors

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""
GPL_HEADER = """Copyright (C) 2020 The Authors

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""
MIT_HEADER = """MIT License

Copyright (c) 2020 The Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD2_HEADER = """Copyright (c) 2020, The Authors

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD3_HEADER = f"""{BSD2_HEADER}
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
HEADERS = {
    "Apache-2.0": APACHE_HEADER,
    "GPL-3.0-or-later": GPL_HEADER,
    "MIT": MIT_HEADER,
    "BSD-2-Clause": BSD2_HEADER,
    "BSD-3-Clause": BSD3_HEADER,
}


def licenses_of(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.licenses for r in licenses.scan_licenses(rows).orderBy("doc_id").collect()]


def test_published_license_headers(spark):
    layouts = [
        lambda text: text,
        lambda text: "".join(f"# {line}".rstrip() + "\n" for line in text.splitlines()) + "import os\n",
        lambda text: "/*\n" + "".join(f" * {line}".rstrip() + "\n" for line in text.splitlines()) + " */\nint x;\n",
        lambda text: "".join(f"// {line}\r\n" for line in text.splitlines()),
        lambda text: " ".join(text.split()),
    ]
    got = licenses_of(spark, [layout(text) for text in HEADERS.values() for layout in layouts])
    assert got == [[name] for name in HEADERS for _ in layouts]


def test_license_notices(spark):
    gnu = "This {} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {}General Public\nLicense "
    fsf = "as published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any later version."
    notices = {
        "Licensed under the MIT License.": ["MIT"],
        "# Tool\nThis project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details": ["MIT"],
        "#!/bin/sh\n# SPDX-License-Identifier: MIT\nset -e": ["MIT"],
        "// SPDX-License-Identifier: (Apache-2.0 OR MIT)\nuse std;": ["MIT", "Apache-2.0"],
        "/* SPDX-License-Identifier: GPL-2.0+ */": ["GPL-2.0-or-later"],
        "SPDX-License-Identifier: LGPL-2.1-only": ["LGPL-2.1-only"],
        "Released under the GPLv3.": ["GPL-3.0-only"],
        gnu.format("program", "") + fsf.format("2"): ["GPL-2.0-or-later"],
        gnu.format("library", "Lesser ") + fsf.format("2.1"): ["LGPL-2.1-or-later"],
        gnu.format("program", "Affero ") + fsf.format("3"): ["AGPL-3.0-or-later"],
        gnu.format("program", "") + "version 2 as published by the Free Software Foundation.": ["GPL-2.0-only"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not": ["MPL-2.0"],
        "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\n"
        "which is available at https://www.eclipse.org/legal/epl-2.0/": ["EPL-2.0"],
        "To the extent possible under law, the author has waived all copyright\nand related or neighboring rights to this work.": ["CC0-1.0"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.": ["CC-BY-NC-SA-3.0"],
        "This code is not licensed under the MIT License.": [],
        "The parcel was released under the old bridge by the MIT University team.": [],
        "License: see the MIT License for an example of a short text": [],
    }
    assert dict(zip(notices, licenses_of(spark, notices), strict=True)) == notices


def test_known_license_sentences_in_any_line_breaks(spark):
    texts, expected = [], []
    for name, text in licenses.SENTENCES.items():
        words = text.split()
        texts += [" ".join(words[:k]) + "\n" + " ".join(words[k:]) for k in range(1, len(words))]
        expected += [[name]] * (len(words) - 1)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.sentence_ids for r in licenses.scan_licenses(rows).orderBy("doc_id").collect()] == expected


def test_url_verdicts(spark):
    urls = [
        ("http://A.Example.NET/en/x?q", "example.net/en/", "allow"),
        ("http://foo.net/", "net/", "block"),
        ("http://foo.net", None, "allow"),
        ("http://bad.example.com/x", None, "block"),
        ("http://good.example.com/x", None, "allow"),
        (None, None, "allow"),
        ("no scheme", None, "allow"),
    ]
    pages = spark.createDataFrame([(k, u[0]) for k, u in enumerate(urls)], "page_id long, url string")
    seen = [("bad.example.com", True)] * 40 + [("good.example.com", False)] * 40 + [("few.example.org", True), ("x.example.org", None)]
    got = hosts.judge_urls(pages, spark.createDataFrame(seen, "host string, bad boolean")).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [u[1:] for u in urls]
    assert (got[0].host, got[0].path, got[5].host) == ("a.example.net", "/en/x", "")
    assert hosts.judge_urls(pages, spark.createDataFrame([], "host string, bad boolean")).count() == len(urls)


def test_bsd_texts_of_any_holder(spark):
    s = licenses.SENTENCES
    conditions = f"{s['bsd-grant']}\n1. {s['bsd-source']}\n2. {s['bsd-binary']}\n"
    names = [f"3. {s['bsd-names'].replace('the copyright holder', holder)}" for holder in ("the University", "Foo, Bar & Co", "the copyright holder")]
    names.append("* Neither the names of its authors nor Foo may be used to endorse or promote products derived from this software without specific prior written permission.")
    texts = [conditions + n for n in names] + [conditions, f"{conditions}3. {s['bsd-advertising']} by Foo.\n4. {s['bsd-names']}"]
    assert licenses_of(spark, texts) == [["BSD-3-Clause"]] * 4 + [["BSD-2-Clause"], ["BSD-4-Clause"]]


def test_a_licence_with_another_one_inside(spark):
    s = licenses.SENTENCES
    text = f"{s['mit-grant']}\n\nSPDX-License-Identifier: Apache-2.0\n\n{s['mit-notice']}"
    assert licenses_of(spark, [text, f"{s['mit-grant']}\n\n{s['mit-notice-next']}"]) == [["MIT", "Apache-2.0"], ["MIT"]]


SYSTEM_TEXTS = "/usr/share/common-licenses"
PUBLISHED = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0",
    "BSD": "BSD-3-Clause",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2-or-later",
    "GFDL-1.3": "GFDL-1.3-or-later",
    "GPL-1": "GPL-1.0-or-later",
    "GPL-2": "GPL-2.0-or-later",
    "GPL-3": "GPL-3.0-or-later",
    "LGPL-2": "LGPL-2.0-or-later",
    "LGPL-2.1": "LGPL-2.1-or-later",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


@pytest.mark.skipif(not os.path.isdir(SYSTEM_TEXTS), reason="no licence texts on this system")
def test_published_licence_texts(spark):
    texts = {}
    for name, license in PUBLISHED.items():
        if os.path.exists(f"{SYSTEM_TEXTS}/{name}"):
            with open(f"{SYSTEM_TEXTS}/{name}", encoding="latin-1") as f:
                texts[f.read()] = [license]
    assert licenses_of(spark, list(texts)) == list(texts.values())
