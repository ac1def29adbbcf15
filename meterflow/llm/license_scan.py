"""Recognising licences by their sentences.

Text is cut into sentences and normalised.  Each sentence that a licence or
licence notice is known to contain gets an identifier, and the sequence of a
text's identifiers is matched against an ordered list of rules.  The first
rule that fits takes its part of the sequence away, so a full notice isn't
reported again by the shorter rules below it.

Only built-in functions are used, within one pass over the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tables import table, whole_text

#: Each pattern of ``SENTENCES`` needs one of these, so a text or sentence
#: without any has no licence sentence.  They are single words, as texts may
#: break a line between two; only ``cc`` alone would be too common.
CUE = (
    r"(?i)licen[sc]e|copyright|permission|redistribution|warrant|endorse|gnu|released|distributed|reserved|domain|commons"
    r"|cc0|gpl|cc[^\p{L}\p{N}]+(by|attribution)"
)

_CC = r"(cc|creative commons) (by|attribution)"
_NC, _SA, _ND = r"(nc|non ?commercial)", r"(sa|share ?alike)", r"(nd|no ?deriv(ative)?s?)"
_SPDX = r"spdx license identifier"
_UNDER = rf"({_SPDX}|(released|licensed|available|distributed) under( the)?( terms of the)?)"

#: Sentence identifiers and what a normalised sentence contains: lower case,
#: words and version numbers separated by single spaces.
SENTENCES = {
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in",
    "mit-warranty": r"the software is provided as is without warranty of any kind",
    "isc-permission": r"permission to use copy modify and or distribute this software for any purpose",
    "bsd-redistribution": r"redistribution and use in source and binary forms with or without modification",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": r"may be used to endorse or promote products derived from this software",
    "bsd-warranty": r"this software is provided by .*as is and any express or implied warranties",
    "agpl3": r"gnu affero general public license.* version 3|agpl ?v?3(\.0)?\b",
    "lgpl2.1": r"gnu (lesser|library) general public license.* version 2(\.1)?\b|lgpl ?v?2(\.[01])?\b",
    "lgpl3": r"gnu lesser general public license.* version 3|lgpl ?v?3(\.0)?\b",
    "gpl2": r"gnu general public license.* version 2\b|gpl ?v?2(\.0)?\b",
    "gpl3": r"gnu general public license.* version 3\b|gpl ?v?3(\.0)?\b",
    "gpl-any": r"gnu general public license",
    "gpl-hope": r"this program is distributed in the hope that it will be useful",
    "gpl-copy": r"you should have received a copy of the gnu",
    "apache2": rf"{_UNDER} apache (license )?(version |v ?)?2(\.0)?\b",
    "apache2-compliance": r"you may not use this file except in compliance with the license",
    "apache2-warranty": r"unless required by applicable law or agreed to in writing software distributed under the license",
    "mpl2": r"subject to the terms of the mozilla public license v(ersion)? ?2\.0",
    "mpl2-name": rf"{_UNDER} (mpl|mozilla public license) (version |v ?)?2\.0",
    "epl2": r"(eclipse public license|license identifier epl|under (the )?epl) (version |v ?)?2\.0",
    "epl1": r"(eclipse public license|license identifier epl|under (the )?epl) (version |v ?)?1\.0",
    "cc0": r"cc0\b|creative commons zero",
    "cc-by-nc-sa": rf"{_CC} {_NC} {_SA}",
    "cc-by-nc-nd": rf"{_CC} {_NC} {_ND}",
    "cc-by-nc": rf"{_CC} {_NC}",
    "cc-by-sa": rf"{_CC} {_SA}",
    "cc-by-nd": rf"{_CC} {_ND}",
    "cc-by": _CC,
    "mit-name": rf"{_UNDER} mit\b",
    "isc-name": rf"{_UNDER} isc\b",
    "bsd3-name": rf"{_UNDER} (bsd 3 clause|(3|three) clause bsd)\b",
    "bsd2-name": rf"{_UNDER} (bsd 2 clause|(2|two) clause bsd)\b",
    "bsd-name": rf"{_UNDER} (\w+ clause )?bsd\b",
    "public-domain": r"(released|placed|dedicated) (in|into|to) the public domain",
    "reserved": r"all rights reserved",
    "some-license": rf"(licensed|released|distributed) under|{_SPDX}",
}

#: Licences and the identifier sequences that stand for them, most specific
#: first.  A sequence is written as ``;id;id;``.
RULES = (
    ("MIT", r";mit-permission;(mit-notice;)?(mit-warranty;)?"),
    ("ISC", r";isc-permission;(mit-warranty;)?"),
    ("BSD-3-Clause", r";bsd-redistribution;bsd-source;bsd-binary;bsd-endorse;(bsd-warranty;)?"),
    ("BSD-2-Clause", r";bsd-redistribution;bsd-source;bsd-binary;(bsd-warranty;)?"),
    ("AGPL-3.0", r";agpl3;(gpl-hope;)?(gpl-any;)?(gpl-copy;)?"),
    ("LGPL-3.0", r";lgpl3;(gpl-hope;)?(gpl-any;)?(gpl-copy;)?"),
    ("LGPL-2.1", r";lgpl2\.1;(gpl-hope;)?(gpl-any;)?(gpl-copy;)?"),
    ("GPL-3.0", r";gpl3;(gpl-hope;)?(gpl-any;)?(gpl-copy;)?"),
    ("GPL-2.0", r";gpl2;(gpl-hope;)?(gpl-any;)?(gpl-copy;)?"),
    ("GPL", r";gpl-any;(gpl-hope;)?(gpl-copy;)?"),
    ("Apache-2.0", r";apache2;(apache2-compliance;)?(apache2-warranty;)?"),
    ("MPL-2.0", r";mpl2;|;mpl2-name;"),
    ("EPL-2.0", r";epl2;"),
    ("EPL-1.0", r";epl1;"),
    ("CC0-1.0", r";cc0;"),
    ("CC-BY-NC-SA", r";cc-by-nc-sa;"),
    ("CC-BY-NC-ND", r";cc-by-nc-nd;"),
    ("CC-BY-NC", r";cc-by-nc;"),
    ("CC-BY-SA", r";cc-by-sa;"),
    ("CC-BY-ND", r";cc-by-nd;"),
    ("CC-BY", r";cc-by;"),
    ("MIT", r";mit-name;"),
    ("ISC", r";isc-name;"),
    ("BSD-3-Clause", r";bsd3-name;"),
    ("BSD-2-Clause", r";bsd2-name;"),
    ("BSD", r";bsd-name;"),
    ("Public-Domain", r";public-domain;"),
    ("All-Rights-Reserved", r";reserved;"),
    ("Unknown", r";[a-z0-9.-]+;"),
)


def sentences(text: Column) -> Column:
    """Normalised sentences.  They end at a full stop, colon or the like
    before white space, or at an empty line, but not within ``v. 2.0`` or after
    ``SPDX-License-Identifier``; single line ends and comment marks are read as
    spaces."""
    ended = F.split(text, r"(?!(?<=\b[vV])\.[^\p{L}\p{N}]+\d)(?<!License-Identifier)[.;:!?][\"')]*\s+|\n\s*\n")
    words = F.transform(ended, lambda s: F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}.]+|\.(?!\d)", " "))
    return F.transform(words, lambda s: F.trim(F.regexp_replace(s, " +", " ")))


def sentence_id(sentence: Column) -> Column:
    """The identifier of a normalised sentence, or NULL if it isn't known."""
    found = F.when(~sentence.rlike(CUE), None)
    for name, pattern in SENTENCES.items():
        found = found.when(sentence.rlike(rf"\b(?:{pattern})"), name)
    return found


def find_licenses(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``licenses`` (distinct, in the
    order of the rules) and ``sentence_ids`` in text order.

    A licence sentence that no special rule explains gives ``Unknown``.  NULL
    and empty texts have no licences.
    """
    ids = F.filter(F.transform(sentences(F.col("text")), sentence_id), F.isnotnull)
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(rule).alias("rule")) for name, rule in RULES))
    # Identifiers that repeat one after another count once.
    sequence = F.regexp_replace(F.concat(F.lit(";"), F.array_join("sentence_ids", ";"), F.lit(";")), r";([^;]+)(?=(;\1)+;)", "")
    left = F.struct(sequence.alias("left"), F.array().cast("array<string>").alias("found"))
    matched = F.aggregate(
        rules,
        left,
        lambda a, r: F.struct(
            F.regexp_replace(a.left, r.rule, F.lit(";")).alias("left"),
            F.when(F.regexp_like(a.left, r.rule), F.array_append(a.found, r["name"])).otherwise(a.found).alias("found"),
        ),
        lambda a: F.array_distinct(a.found),
    )
    none = F.array().cast("array<string>")
    return (
        documents.select("doc_id", whole_text().alias("text"))
        .select("doc_id", F.when(F.col("text").rlike(CUE), ids).otherwise(none).alias("sentence_ids"))
        .select("doc_id", F.when(F.size("sentence_ids") > 0, matched).otherwise(none).alias("licenses"), "sentence_ids")
    )


def documents_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and licence sentences in each document."""
    return find_licenses(table(spark, folder, "documents"))
