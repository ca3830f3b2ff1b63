"""Fill-in-the-middle texts: cuts against a line-by-line loop, and exact restoration."""

from __future__ import annotations

import hashlib
from collections import Counter

from citytrace.llm import infilling

TEXTS = [
    None,
    "",
    "\n",
    "one line",
    "one\n\ntwo\r\nthree",
    "é 👍🏽\n" * 50 + "end <P",
    "S>\nstarts like a marker\n<",
    "a text with <M> inside\nand more",
    "x" * 300_000 + "\n" + "y\n" * 100_000,
]


def cut_by_loop(doc_id: int, text: str) -> tuple[int, int, int]:
    """Number of lines, and the characters of prefix and middle."""
    ends = [i + 1 for i, c in enumerate(text) if c == "\n"]
    if text and not text.endswith("\n"):
        ends.append(len(text))
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    first, second = sorted(int(digest[k : k + 8], 16) % (len(ends) + 1) for k in (0, 8))
    start, end = (([0, *ends])[k] for k in (first, second))
    return len(ends), start, end - start


def test_cuts_and_restoration(spark):
    rows = [(100 * k + i, text, "own", 0) for k in range(8) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n long").repartition(4)
    got = {r.doc_id: r for r in infilling.infilling_texts(docs).collect()}
    digests = {r.doc_id: r for r in infilling.infilling_digests(docs).collect()}
    assert len(got) == len(digests) == len(rows)
    forms = Counter()
    for doc_id, text, *_ in rows:
        text, r = text or "", got[doc_id]
        n, prefix, middle = cut_by_loop(doc_id, text)
        forms[r.form] += 1
        assert r.n == n
        assert digests[doc_id].restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert digests[doc_id].output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        if not text or "<M>" in text:
            assert (r.form, r.prefix_chars, r.middle_chars, r.output) == ("plain", None, None, text)
            continue
        assert (r.prefix_chars, r.middle_chars) == (prefix, middle)
        before, moved, after = text[:prefix], text[prefix : prefix + middle], text[prefix + middle :]
        assert r.output == {"psm": f"<P>{before}<S>{after}<M>{moved}", "spm": f"<S>{after}<P>{before}<M>{moved}"}[r.form]
    assert forms["psm"] > 10 and forms["spm"] > 10


def test_rate_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, "a\nb"), (3, "a\nb")], "doc_id long, text string")
    assert [r.output for r in infilling.infilling_texts(docs, infilling.Infilling(rate=0)).collect()] == ["a\nb"] * 3
    assert len({r.output for r in infilling.infilling_texts(docs).where("doc_id is null").collect()}) == 1
    assert infilling.infilling_texts(docs.where("false")).count() == 0


def test_other_units():
    words = infilling.Infilling(unit=r"\S+\s*|\s+", suffix_first=0)
    n, form, _, _, output = words.apply(1, "  some words\n here ")
    assert (n, form) == (4, "psm") and sorted(output.replace("<P>", "").replace("<S>", "").replace("<M>", "")) == sorted("  some words\n here ")
