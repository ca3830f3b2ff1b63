"""Licence recognition by sentences.

A text is cut into sentences, and each normalised sentence is looked up in a table
of known licence sentences, which are cut in the same way. A licence is an ordered rule
over their identifiers: it is recognised where the text's known sentences follow each
other in the rule's order, whatever stands between them, other known sentences
included.

Notices that only name a licence come in many wordings. What a sentence says after
words like "licensed under" is searched for the names in a second table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SENTENCES = {
    "mit-short": "Released under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
    "it and redistribute it freely, subject to the following restrictions:",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and "
    "transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is "
    "furnished to do so, all subject to the following:",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "mit-notice-next": "The above copyright notice and this permission notice (including the next paragraph) shall be included in all copies "
    "or substantial portions of the Software.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "gpl1-title": "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "gpl3-with-agpl3": "Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a "
    "work licensed under version 3 of the GNU Affero General Public License into a single combined work, and to convey the resulting work.",
    "lgpl2-title": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "lgpl2.1-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "agpl3-with-gpl3": "Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a "
    "work licensed under version 3 of the GNU General Public License into a single combined work, and to convey the resulting work.",
    "gfdl1.2-title": "GNU Free Documentation License Version 1.2, November 2002",
    "gfdl1.3-title": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "mpl1.1-title": "MOZILLA PUBLIC LICENSE Version 1.1",
    "artistic-preamble": "The intent of this document is to state the conditions under which a Package may be copied, such that the Copyright "
    "Holder maintains some semblance of artistic control over the development of the package, while giving the users of the package the "
    "right to use and distribute the Package in a more-or-less customary fashion, plus the right to make reasonable modifications.",
    "cc-by-nc-short": "Licensed under CC BY-NC 4.0.",
    "cc-by-short": "Licensed under CC BY 4.0.",
    "cc-by-sa-short": "Licensed under CC BY-SA 4.0.",
}
"""Licence sentences by identifier, as their publishers word them."""

OPEN_SENTENCES = {
    "bsd-names": r"^neither the names? of .+ may be used to endorse or promote products derived from this software without specific prior "
    r"written permission$",
    "bsd-source": r"^redistributions of source code must retain the (?:above )?copyright notice.* this list of conditions and the following disclaimer$",
    "bsd-binary": r"^redistributions in binary form must reproduce the (?:above )?copyright notice.* this list of conditions and the following "
    r"disclaimer in the documentation and or other materials provided with the distribution$",
}
"""Patterns of normalised sentences that name a holder or vary otherwise, by identifier."""


@dataclass(frozen=True)
class Rule:
    """A licence, its kind, and the sentences that state it, in order."""

    license: str
    kind: str
    sentences: tuple[str, ...]


STATEMENT = (
    r"(?<!not )(?<!never )(?<!longer )(?<!formerly )(?<!previously )\b(?:(?:licen[sc]ed|released|distributed|redistributed|published|"
    r"available|provided|shared|used|covered|governed|modify (?:it|this document)|possible) (?:under|by)|subject to|licen[sc]e identifier|^licen[sc]e) "
    r"(.*?)(?:\b(?:not|unlike|see|except|instead|but)\b.*)?$"
)
"""What a normalised sentence names as its licence."""


@dataclass(frozen=True)
class Notice:
    """A licence, its kind, and a pattern of its names and SPDX identifier in normalised words."""

    id: str
    license: str
    kind: str
    names: str


def gnu_notices(short: str, name: str, versions: dict[str, str]) -> list[Notice]:
    """Notices of a GNU licence, for each version with and without later ones."""
    later = r" (?:of the licen[sc]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)\b"
    found = []
    for version, digits in versions.items():
        named = (
            rf"(?:(?:{name}|\b{short})(?: {short})?(?: as published by the free software foundation)?(?: either)?(?: version)? ?v?{digits}"
            rf"|version {digits} of the (?:gnu )?(?:{name}|{short}))\b"
        )
        major = version.removesuffix(".0")
        found.append(Notice(f"{short}{major}-later", f"{short.upper()}-{version}-or-later", "copyleft", f"{named}(?={later})"))
        found.append(Notice(f"{short}{major}-short", f"{short.upper()}-{version}-only", "copyleft", f"{named}(?!{later})"))
    return found


def creative_commons_notices() -> list[Notice]:
    """Notices of the Creative Commons licences with attribution."""
    words = {"nc": "(?:nc|non ?commercial)", "sa": "(?:sa|share ?alike)", "nd": "(?:nd|no ?deriv(?:ative)?s(?: works)?)"}
    kinds = {"": "permissive", "sa": "copyleft", "nd": "no derivatives", "nc": "non-commercial", "nc-sa": "non-commercial", "nc-nd": "non-commercial"}
    found = []
    for terms, kind in kinds.items():
        code = f"by-{terms}".strip("-")
        extra = "".join(f" {words[t]}" for t in terms.split("-") if t)
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            number = version.replace(".", " ")
            names = rf"\b(?:cc|creative commons)(?: cc)? (?:by|attribution){extra}(?: licen[sc]e)?(?: version)? ?v?{number}\b"
            own = f"cc-{code}-short" if version == "4.0" else f"cc-{code}-{version}-short"
            found.append(Notice(own, f"CC-{code.upper()}-{version}", kind, names))
    return found


NOTICES = (
    Notice("mit-short", "MIT", "permissive", r"(?:^|\b(?:the|an?|or|and|of) )(?:mit|expat)\b(?! (?:0|style|like|university|press)\b)"),
    Notice("mit-0-short", "MIT-0", "permissive", r"\bmit (?:0|no attribution)\b"),
    Notice("apache-short", "Apache-2.0", "permissive", r"\b(?:apache|asl)(?: software)?(?: licen[sc]e)?(?: version)? ?v?2(?: 0)?\b"),
    Notice("bsd3-short", "BSD-3-Clause", "permissive", r"\b(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|revised|modified) bsd)\b"),
    Notice("bsd2-short", "BSD-2-Clause", "permissive", r"\b(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|freebsd licen[sc]e)\b"),
    Notice("0bsd-short", "0BSD", "permissive", r"\b(?:0bsd|(?:bsd )?zero clause bsd|bsd zero clause)\b"),
    Notice("isc-short", "ISC", "permissive", r"(?:^|\b(?:the|an?|or|and|of) )isc\b"),
    Notice("zlib-short", "Zlib", "permissive", r"\bzlib\b"),
    Notice("boost-short", "BSL-1.0", "permissive", r"\b(?:boost software licen[sc]e|bsl 1 0)\b"),
    Notice("unlicense-short", "Unlicense", "permissive", r"\bunlicense\b"),
    Notice("cc0-short", "CC0-1.0", "permissive", r"\b(?:cc0|creative commons zero|waived all copyright and related or neighbou?ring rights)\b"),
    *gnu_notices("gpl", "(?<!lesser )(?<!library )(?<!affero )general public licen[sc]e", {"1.0": r"1(?: 0)?+", "2.0": r"2(?: 0)?+(?! 1\b)", "3.0": "3(?: 0)?+"}),
    *gnu_notices("lgpl", "(?:lesser|library) general public licen[sc]e", {"2.0": r"2(?: 0)?+(?! 1\b)", "2.1": "2 1", "3.0": "3(?: 0)?+"}),
    *gnu_notices("agpl", "affero general public licen[sc]e", {"3.0": "3(?: 0)?+"}),
    *gnu_notices("gfdl", "free documentation licen[sc]e", {"1.1": "1 1", "1.2": "1 2", "1.3": "1 3"}),
    Notice("mpl1.1-short", "MPL-1.1", "copyleft", r"\b(?:mozilla public licen[sc]e|mpl)(?: mpl)?(?: version| v)? ?v?1 1\b"),
    Notice("mpl2-short", "MPL-2.0", "copyleft", r"\b(?:mozilla public licen[sc]e|mpl)(?: mpl)?(?: version| v)? ?v?2(?: 0)?\b"),
    Notice("epl1-short", "EPL-1.0", "copyleft", r"\b(?:eclipse public licen[sc]e|epl)(?: epl)?(?: version| v)? ?v?1(?: 0)?\b"),
    Notice("epl2-short", "EPL-2.0", "copyleft", r"\b(?:eclipse public licen[sc]e|epl)(?: epl)?(?: version| v)? ?v?2(?: 0)?\b"),
    *creative_commons_notices(),
)

def gnu_texts(license: str, name: str, later: bool = True) -> tuple[Rule, ...]:
    """Rules of a GNU licence's whole text, which may end with a notice that allows later versions."""
    alone = Rule(f"{license}-only", "copyleft", (f"{name}-title",))
    return (Rule(f"{license}-or-later", "copyleft", (f"{name}-title", f"{name}-later")), alone) if later else (alone,)


RULES = (
    *gnu_texts("GPL-1.0", "gpl1"),
    *gnu_texts("GPL-2.0", "gpl2"),
    *gnu_texts("GPL-3.0", "gpl3"),
    *gnu_texts("LGPL-2.0", "lgpl2"),
    *gnu_texts("LGPL-2.1", "lgpl2.1"),
    *gnu_texts("LGPL-3.0", "lgpl3", later=False),
    *gnu_texts("AGPL-3.0", "agpl3"),
    *gnu_texts("GFDL-1.2", "gfdl1.2"),
    *gnu_texts("GFDL-1.3", "gfdl1.3"),
    Rule("MPL-1.1", "copyleft", ("mpl1.1-title",)),
    Rule("Artistic-1.0", "permissive", ("artistic-preamble",)),
    Rule("BSD-4-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    Rule("BSD-3-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    Rule("BSD-2-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary")),
    Rule("MIT", "permissive", ("mit-grant", "mit-notice")),
    Rule("MIT", "permissive", ("mit-grant", "mit-notice-next")),
    Rule("ISC", "permissive", ("isc-grant",)),
    Rule("ISC", "permissive", ("isc-grant-and",)),
    Rule("0BSD", "permissive", ("0bsd-grant",)),
    Rule("Zlib", "permissive", ("zlib-grant",)),
    Rule("BSL-1.0", "permissive", ("boost-grant",)),
    Rule("Unlicense", "permissive", ("unlicense-grant",)),
    *(Rule(n.license, n.kind, (n.id,)) for n in NOTICES),
)
"""Tried in this order; a rule uses its sentences up, so longer rules come first."""


def normalised_sentence(sentence: Column) -> Column:
    """Lower case, with each run of anything but ASCII letters and digits as one space; a plus sign reads "or later"."""
    return F.trim(F.regexp_replace(F.replace(F.lower(sentence), F.lit("+"), F.lit(" or later ")), "[^a-z0-9]+", " "))


def sentences(text: Column, known: dict[str, str] = SENTENCES) -> Column:
    """The text's sentences.

    A line with an SPDX identifier or a `License:` field is one sentence. Others are cut after `.`, `!`, `?` or `:` with white space, before a web address, at
    blank lines, and before words that start a known sentence, capitals included. Other
    line breaks, and comment marks at the start of a line, don't cut a sentence.
    """
    # Titles stand between blank lines; their words also occur within sentences.
    starts = sorted({" ".join(t.split()[:2]) for name, t in known.items() if not name.endswith("-title")})
    start = "|".join(map(re.escape, starts))
    field = r"(?:License-Identifier|\b[Ll]icense):"
    after = rf"(?<=[.!?:])(?<! v\.)(?<!License-Identifier:)(?<!\b[Ll]icense:)\s[\s*#/]*|\s(?=SPDX-License)|\n(?<={field}[^\n]{{1,120}}\n)"
    return F.split(text, rf"{after}|\s(?=https?://)|\n[\s*#/]*\n|[\s*#/](?=(?:{start})\b)")


def scan_licenses(
    docs: DataFrame, known: dict[str, str] = SENTENCES, rules: tuple[Rule, ...] = RULES, notices: tuple[Notice, ...] = NOTICES
) -> DataFrame:
    """For each row: `doc_id, sentence_ids, licenses, kinds`.

    `sentence_ids` has the known sentences in text order, repeated ones too; the parts of
    an entry of `known` that is cut itself are numbered, as in `grant/2`. A sentence that
    names several licences has an identifier for each. `licenses`
    and `kinds` have the recognised licences once each, in the order of the rules. Null
    and empty texts, and texts without known sentences, have empty lists. Works within
    each row, without a shuffle.
    """
    spark = docs.sparkSession
    names = list(known)
    plain = spark.createDataFrame([(n, known[n]) for n in names], "id string, text string")
    by_text: dict[str, str] = {}
    parts: dict[str, list[str]] = {}
    for row in plain.select("id", F.transform(sentences(F.col("text"), known), normalised_sentence).alias("cut")).collect():
        cut = [t for t in row["cut"] if t]
        # Entries may have parts in common, which keep their first name.
        parts[row["id"]] = [by_text.setdefault(t, row["id"] if len(cut) == 1 else f"{row['id']}/{k}") for k, t in enumerate(cut, 1)]
    table = F.create_map(*(F.lit(x) for pair in by_text.items() for x in pair))
    unknown = F.array().cast("array<string>")

    def named(statement: Column) -> Column:
        return F.when(statement != "", F.array_compact(F.array(*(F.when(statement.rlike(n.names), F.lit(n.id)) for n in notices)))).otherwise(unknown)

    def identify(sentence: Column) -> Column:
        same = F.try_element_at(table, sentence)
        # The one-element array has the statement worked out once for all names.
        statement = F.array(F.regexp_extract(sentence, STATEMENT, 1))
        notice = F.contains(sentence, F.lit("under ")) | F.contains(sentence, F.lit("licen")) | F.contains(sentence, F.lit("subject to "))
        worded = F.lit(None).cast("string")
        for name, pattern in OPEN_SENTENCES.items():
            worded = F.when(sentence.rlike(pattern), F.lit(name)).otherwise(worded)
        worded = F.when(sentence.startswith("redistributions ") | sentence.startswith("neither the name"), worded)
        return F.when(same.isNotNull(), F.array(same)).when(worded.isNotNull(), F.array(worded)).when(notice, F.flatten(F.transform(statement, named))).otherwise(unknown)

    cut = F.transform(sentences(F.coalesce("text", F.lit("")), known), normalised_sentence)
    found = docs.select("doc_id", F.flatten(F.transform(cut, identify)).alias("sentence_ids"))
    steps = []
    for rule in rules:
        ids = [f",{p}," for name in rule.sentences for p in parts.get(name, [name])]
        pattern, between = "(.*?)".join(map(re.escape, ids)), "".join(f"${k}" for k in range(1, len(ids)))
        values = {"first": ids[0], "pattern": pattern, "between": between, "license": rule.license, "kind": rule.kind}
        steps.append(F.struct(*(F.lit(v).alias(k) for k, v in values.items())))
    nothing = F.array().cast("array<struct<license:string,kind:string>>")
    start = F.struct(F.concat(F.lit(","), F.array_join("sentence_ids", ",,"), F.lit(",")).alias("left"), nothing.alias("hits"))

    def apply_rule(state: Column, rule: Column) -> Column:
        """Takes a rule's sentences out, which may have others between them, and notes its licence."""
        left = F.regexp_replace(state["left"], rule["pattern"], rule["between"])
        hit = F.array(F.struct(rule["license"].alias("license"), rule["kind"].alias("kind")))
        applies = F.contains(state["left"], rule["first"]) & F.rlike(state["left"], rule["pattern"])
        return F.when(applies, F.struct(left.alias("left"), F.concat(state["hits"], hit).alias("hits"))).otherwise(state)

    hits = F.when(F.size("sentence_ids") > 0, F.aggregate(F.array(*steps), start, apply_rule, lambda s: s["hits"])).otherwise(nothing)
    return found.withColumn("hits", hits).select(
        "doc_id",
        "sentence_ids",
        F.array_distinct("hits.license").alias("licenses"),
        F.array_distinct("hits.kind").alias("kinds"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in the whole `documents` table."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
