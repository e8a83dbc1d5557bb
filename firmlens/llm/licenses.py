"""Licence scan by known sentences.

Texts are cut into sentences and normalised to lower-case words. Sentences that
licences are known to use have identifiers, and a licence is an ordered run of
identifiers. Rules are tried in order, the longer and more specific first; a
sentence that a rule has used is not available to those after it. Sentences of
unknown wording count by the licence that they name. SPDX tags are read as they
stand. Everything happens within a row, so the scan needs no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm.corpus import documents, text_of

# Parts of a normalised sentence that differ from one notice to the next, and what they are read as.
VARIABLE = (
    (r"^(?:neither the names? of .*)?nor the names? of (?:its|any|their) contributors", "no names"),
    (r"^the names? of .* may not be used to endorse", "no names may be used to endorse"),
    (
        r"^(?:(?:(?!(?:if|unless|when|whether|that|no|not|nothing|none) )[a-z0-9]+ ){1,6}(?:is|are) )?"
        r"(?:licensed|released|distributed|published|available) under (?:the )?(?:terms of (?:the )?)?",
        "licensed under ",
    ),
    (r" see (?:the )?licen[cs]e[a-z0-9 ]*$", ""),
)
FREE = "you can redistribute it and or modify it under the terms of the gnu"
FOUNDATION = "public license as published by the free software foundation"
LATER = "either version {} of the license or at your option any later version"

# Identifier and normalised wording of sentences in common licence notices. A sentence
# that has a semicolon or colon within it is listed in the parts that SENTENCE_END yields.
SENTENCES = (
    ("apache notice", "licensed under the apache license version 2 0"),
    ("apache notice", "licensed under the apache license version 2 0 the license"),
    (
        "apache notice",
        "licensed under the apache license version 2 0 the license you may not use this file"
        " except in compliance with the license",
    ),
    ("mit notice", "released under the mit license"),
    ("mit notice", "licensed under the mit license"),
    (
        "mit grant",
        "permission is hereby granted free of charge to any person obtaining a copy of this"
        " software and associated documentation files the software to deal in the software without"
        " restriction including without limitation the rights to use copy modify merge publish"
        " distribute sublicense and or sell copies of the software and to permit persons to whom"
        " the software is furnished to do so subject to the following conditions",
    ),
    (
        "mit condition",
        "the above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the software",
    ),
    (
        "isc grant",
        "permission to use copy modify and or distribute this software for any purpose with or"
        " without fee is hereby granted provided that the above copyright notice and this"
        " permission notice appear in all copies",
    ),
    (
        "bsd grant",
        "redistribution and use in source and binary forms with or without modification are"
        " permitted provided that the following conditions are met",
    ),
    (
        "bsd source",
        "redistributions of source code must retain the above copyright notice this list of"
        " conditions and the following disclaimer",
    ),
    (
        "bsd binary",
        "redistributions in binary form must reproduce the above copyright notice this list of"
        " conditions and the following disclaimer in the documentation and or other materials"
        " provided with the distribution",
    ),
    (
        "bsd names",
        "neither the name of the copyright holder nor the names of its contributors may be used to"
        " endorse or promote products derived from this software without specific prior written"
        " permission",
    ),
    ("gpl3 notice", "this work is licensed under the gnu general public license version 3"),
    ("gpl3 notice", "licensed under the gnu general public license version 3"),
    ("gpl2 notice", "licensed under the gnu general public license version 2"),
    (
        "gpl terms",
        "you can redistribute it and or modify it under the terms of the gnu general public license"
        " as published by the free software foundation",
    ),
    ("version 3 or later", "either version 3 of the license or at your option any later version"),
    ("version 2 or later", "either version 2 of the license or at your option any later version"),
    (
        "gpl3 later",
        "you can redistribute it and or modify it under the terms of the gnu general public license"
        " as published by the free software foundation either version 3 of the license or at your"
        " option any later version",
    ),
    (
        "gpl2 later",
        "you can redistribute it and or modify it under the terms of the gnu general public license"
        " as published by the free software foundation either version 2 of the license or at your"
        " option any later version",
    ),
    (
        "gpl3 later",
        "this program is free software you can redistribute it and or modify it under the terms of"
        " the gnu general public license as published by the free software foundation either"
        " version 3 of the license or at your option any later version",
    ),
    (
        "gpl2 later",
        "this program is free software you can redistribute it and or modify it under the terms of"
        " the gnu general public license as published by the free software foundation either"
        " version 2 of the license or at your option any later version",
    ),
    ("version 2.1 or later", LATER.format("2 1")),
    ("lgpl terms", f"{FREE} lesser general {FOUNDATION}"),
    ("lgpl2.1 later", f"{FREE} lesser general {FOUNDATION} {LATER.format('2 1')}"),
    ("lgpl3 later", f"{FREE} lesser general {FOUNDATION} {LATER.format('3')}"),
    ("lgpl2.1 notice", "licensed under the gnu lesser general public license version 2 1"),
    ("lgpl3 notice", "licensed under the gnu lesser general public license version 3"),
    ("agpl terms", f"{FREE} affero general {FOUNDATION}"),
    ("agpl3 later", f"{FREE} affero general {FOUNDATION} {LATER.format('3')}"),
    ("agpl3 notice", "licensed under the gnu affero general public license version 3"),
    (
        "mpl notice",
        "if a copy of the mpl was not distributed with this file you can obtain one at http mozilla"
        " org mpl 2 0",
    ),
    (
        "mpl notice",
        "if a copy of the mpl was not distributed with this file you can obtain one at https mozilla"
        " org mpl 2 0",
    ),
    ("mpl notice", "licensed under the mozilla public license version 2 0"),
    ("mpl notice", "licensed under the mozilla public license 2 0"),
    (
        "cc0 notice",
        "you should have received a copy of the cc0 public domain dedication along with this software",
    ),
    ("cc0 notice", "licensed under cc0 1 0"),
    ("cc0 notice", "licensed under cc0 1 0 universal"),
    ("cc by notice", "licensed under cc by 4 0"),
    ("cc by notice", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc by sa notice", "licensed under cc by sa 4 0"),
    ("cc by nc notice", "licensed under cc by nc 4 0"),
)

# Licence and its sentences in order, in the order in which rules apply.
RULES = (
    ("BSD-3-Clause", ("bsd grant", "bsd source", "bsd binary", "bsd names")),
    ("BSD-2-Clause", ("bsd grant", "bsd source", "bsd binary")),
    ("MIT", ("mit notice", "mit grant", "mit condition")),
    ("MIT", ("mit grant", "mit condition")),
    ("MIT", ("mit notice",)),
    ("ISC", ("isc grant",)),
    ("GPL-3.0-or-later", ("gpl3 later",)),
    ("GPL-3.0-or-later", ("gpl terms", "version 3 or later")),
    ("GPL-2.0-or-later", ("gpl2 later",)),
    ("GPL-2.0-or-later", ("gpl terms", "version 2 or later")),
    ("LGPL-3.0-or-later", ("lgpl3 later",)),
    ("LGPL-3.0-or-later", ("lgpl terms", "version 3 or later")),
    ("LGPL-2.1-or-later", ("lgpl2.1 later",)),
    ("LGPL-2.1-or-later", ("lgpl terms", "version 2.1 or later")),
    ("AGPL-3.0-or-later", ("agpl3 later",)),
    ("AGPL-3.0-or-later", ("agpl terms", "version 3 or later")),
    ("LGPL-3.0-only", ("lgpl3 notice",)),
    ("LGPL-2.1-only", ("lgpl2.1 notice",)),
    ("AGPL-3.0-only", ("agpl3 notice",)),
    ("MPL-2.0", ("mpl notice",)),
    ("CC0-1.0", ("cc0 notice",)),
    ("GPL-3.0-only", ("gpl3 notice",)),
    ("GPL-2.0-only", ("gpl2 notice",)),
    ("Apache-2.0", ("apache notice",)),
    ("CC-BY-NC-4.0", ("cc by nc notice",)),
    ("CC-BY-SA-4.0", ("cc by sa notice",)),
    ("CC-BY-4.0", ("cc by notice",)),
)

# How normalised sentences name licences; the first that fits counts.
VERSION = " ?(?:licen[cs]e )?(?:version |v ?)?"
PUBLIC = "general public licen[cs]e"
OR_LATER = "(?: 0)?(?: licen[cs]e)? (?:or|and) (?:at your option )?(?:any )?(?:later|newer)"
NAMES = (
    ("AGPL-3.0-or-later", rf"\b(?:agpl|affero {PUBLIC}){VERSION}3{OR_LATER}"),
    ("AGPL-3.0-only", rf"\b(?:agpl|affero {PUBLIC}){VERSION}3\b"),
    ("LGPL-3.0-or-later", rf"\b(?:lgpl|lesser {PUBLIC}){VERSION}3{OR_LATER}"),
    ("LGPL-3.0-only", rf"\b(?:lgpl|lesser {PUBLIC}){VERSION}3\b"),
    ("LGPL-2.1-or-later", rf"\b(?:lgpl|lesser {PUBLIC}){VERSION}2 1{OR_LATER}"),
    ("LGPL-2.1-only", rf"\b(?:lgpl|lesser {PUBLIC}){VERSION}2 1\b"),
    ("GPL-3.0-or-later", rf"\b(?:gpl|gnu {PUBLIC}){VERSION}3{OR_LATER}"),
    ("GPL-3.0-only", rf"\b(?:gpl|gnu {PUBLIC}){VERSION}3\b"),
    ("GPL-2.0-or-later", rf"\b(?:gpl|gnu {PUBLIC}){VERSION}2{OR_LATER}"),
    ("GPL-2.0-only", rf"\b(?:gpl|gnu {PUBLIC}){VERSION}2\b"),
    ("Apache-2.0", rf"\bapache(?: software)?{VERSION}2\b"),
    ("BSD-3-Clause", r"\bbsd 3 clause|\b3 clause bsd|\b(?:new|modified|revised) bsd licen[cs]e"),
    ("BSD-2-Clause", r"\bbsd 2 clause|\b2 clause bsd|\b(?:simplified bsd|freebsd) licen[cs]e"),
    ("MIT", r"\b(?:mit|expat) licen[cs]e"),
    ("ISC", r"\bisc licen[cs]e"),
    ("BSL-1.0", r"\bboost software licen[cs]e"),
    ("EPL-2.0", rf"\b(?:epl|eclipse public){VERSION}2\b"),
    ("EPL-1.0", rf"\b(?:epl|eclipse public){VERSION}1\b"),
    ("MPL-2.0", rf"\b(?:mpl|mozilla public){VERSION}2\b"),
    ("Zlib", r"\bzlib licen[cs]e"),
    ("Unlicense", r"\bthe unlicen[cs]e|\bfree and unencumbered software released into the public domain"),
    ("CC0-1.0", r"\bcc0\b"),
)
# Sentences that say this name a licence that does not apply.
DENIAL = r"\b(?:not|never|nothing|none|unlike|incompatible|instead|except|formerly|previously|no longer)\b"
SPDX_TAG = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() -]+)"

# A sentence ends at a mark before white space (a semicolon or colon too) or at a blank line.
SENTENCE_END = r"[.;:!?]+(?:\s+|$)|\n\s*\n"
HINT = r"(?i)licen[cs]e|permission|redistribut|public\s+domain|\bmpl\b|released\s+under|gpl-?\s?v?[23]|\bcc0\b"


def _normalised(sentence: Column) -> Column:
    words = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    for part, read_as in VARIABLE:
        words = F.regexp_replace(words, part, read_as)
    return words


def _known_wording(words: str) -> str:
    for part, read_as in VARIABLE:
        words = re.sub(part, read_as, words)
    return words


def _named(words: Column) -> Column:
    """The licence that a normalised sentence names, unless it says that it does not apply."""
    name = F.coalesce(*[F.when(words.rlike(pattern), f"{licence} by name") for licence, pattern in NAMES])
    return F.when(~words.rlike(DENIAL), name)


def _tagged(text: Column) -> Column:
    """Licences in the SPDX tags of a text; exceptions after WITH are left out."""
    tags = F.regexp_extract_all(text, F.lit(SPDX_TAG), 1)
    parts = F.flatten(F.transform(tags, lambda t: F.split(F.regexp_replace(t, r"\s+WITH\s+\S+", " "), r"[()\s]+")))
    return F.array_distinct(F.filter(parts, lambda x: ~x.isin("", "AND", "OR") & x.rlike("^[A-Za-z]")))


def _identifiers(sentences: Column) -> Column:
    """Identifiers of the known sentences, in order."""
    names = {_known_wording(words): name for name, words in SENTENCES}
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    longest = max(len(words) for _, words in SENTENCES)
    named = F.transform(
        # Numbering, comment marks and quotes may add to a sentence's length.
        F.filter(sentences, lambda s: (F.length(s) <= 2 * longest) & s.rlike(HINT)),
        lambda s: F.transform(
            F.array(_normalised(s)), lambda words: F.coalesce(F.try_element_at(known, words), _named(words))
        )[0],
    )
    return F.filter(named, lambda x: x.isNotNull())


def _licences(identifiers: Column) -> Column:
    """Licences whose sentences follow one another in the identifiers."""
    rules = F.array(
        *[
            F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{s}>" for s in parts)).alias("run"))
            for name, parts in (*RULES, *((n, (f"{n} by name",)) for n, _ in NAMES))
        ]
    )
    run = F.array_join(F.transform(identifiers, lambda x: F.concat(F.lit("<"), x, F.lit(">"))), "")
    start = F.struct(run.alias("left"), F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        # What a rule has used leaves a gap, so sentences around it do not become neighbours.
        return F.when(
            F.contains(state["left"], rule["run"]),
            F.struct(
                F.replace(state["left"], rule["run"], F.lit("|")).alias("left"),
                F.array_union(state["found"], F.array(rule["name"])).alias("found"),
            ),
        ).otherwise(state)

    return F.aggregate(rules, start, apply, lambda state: state["found"])


def scan_licences(docs: DataFrame) -> DataFrame:
    """Add ``licences`` and ``licence_sentences`` to (doc_id, text) rows, as ``scan``.

    A notice counts whether it is wrapped over several lines or stands on a
    line of its own after one without a full stop. Null and empty texts have
    no licences; every row, repeated or not, is scanned by itself; an empty table
    gives an empty result.
    """
    text = text_of(docs["text"])
    wrapped = F.split(text, SENTENCE_END)
    by_line = F.flatten(F.transform(F.split(text, "\n"), lambda x: F.split(x, SENTENCE_END)))
    nothing = F.array().cast("array<string>")
    found = docs.select(
        docs["doc_id"],
        F.when(text.rlike(HINT), _identifiers(wrapped)).otherwise(nothing).alias("wrapped"),
        F.when(text.rlike(HINT), _identifiers(by_line)).otherwise(nothing).alias("by_line"),
        F.when(F.contains(text, F.lit("SPDX-License-Identifier:")), _tagged(text)).otherwise(nothing).alias("tagged"),
    )
    either = F.array_union("wrapped", "by_line")
    licences = F.array_union(_licences(F.col("wrapped")), _licences(F.col("by_line")))
    return found.select(
        "doc_id",
        F.array_union(F.when(F.size(either) > 0, licences).otherwise(nothing), "tagged").alias("licences"),
        either.alias("licence_sentences"),
    )


def run_licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states, and the sentences they were known by."""
    return scan_licences(documents(spark, data_dir))
