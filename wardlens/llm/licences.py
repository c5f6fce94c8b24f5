"""Licence notices in documents by sentence rules.

Sentences are brought to a plain form and looked up among known licence sentences.  The sequence of
the identifiers found is then matched against ordered rules, the most specific first.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Identifier of a licence sentence -> pattern over its plain form (lower case, single spaces, no punctuation but dots in versions).
SENTENCES = {
    "apache-2.0": r"(?:.* )?(?:licensed|licenses .*) under the apache licen[sc]e(?: version)? 2\.0.*|.*spdx licen[sc]e identifier apache 2\.0.*",
    "mit-name": r"(?:released|licensed|distributed|available)?.*under the (?:terms of the )?mit licen[sc]e|the mit licen[sc]e(?: mit)?|.*spdx licen[sc]e identifier mit",
    "mit-grant": r"(?:.* )?permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files.*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": r".*(?:software|work) is provided (?:by the copyright holders and contributors )?as is.*",
    "bsd-grant": r".*redistribution and use in source and binary forms with or without modification are permitted.*",
    "bsd-source": r".*redistributions of source code must retain the above copyright notice.*",
    "bsd-binary": r".*redistributions in binary form must reproduce the above copyright notice.*",
    "bsd-endorse": r".*neither the name of .* may be used to endorse or promote products derived from this software.*",
    "isc-grant": r"(?:.* )?permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted.*",
    "gpl-3.0": r".*under (?:the terms of )?the gnu general public licen[sc]e.*version 3(?:\.0)?\b.*",
    "gpl-2.0": r".*under (?:the terms of )?the gnu general public licen[sc]e.*version 2(?:\.0)?\b.*",
    "lgpl": r".*under (?:the terms of )?the gnu (?:lesser|library) general public licen[sc]e.*",
    "agpl-3.0": r".*under (?:the terms of )?the gnu affero general public licen[sc]e.*",
    "gpl": r".*under (?:the terms of )?the gnu general public licen[sc]e.*",
    "mpl-2.0": r".*subject to the terms of the mozilla public licen[sc]e v(?:ersion)? ?2\.0.*",
    "cc-by-nc-sa-4.0": r".*(?:cc by nc sa|creative commons attribution noncommercial sharealike) 4\.0.*",
    "cc-by-nc-nd-4.0": r".*(?:cc by nc nd|creative commons attribution noncommercial noderivatives) 4\.0.*",
    "cc-by-nc-4.0": r".*(?:cc by nc|creative commons attribution noncommercial) 4\.0.*",
    "cc-by-sa-4.0": r".*(?:cc by sa|creative commons attribution sharealike) 4\.0.*",
    "cc-by-4.0": r".*(?:cc by|creative commons attribution) 4\.0.*",
    "cc0-1.0": r".*(?:cc0|creative commons zero)(?: 1\.0)?.*",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "all-rights-reserved": r".*all rights reserved",
}

# Ordered rules: the licence named first whose sentences follow each other, others in between allowed, takes those sentences.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-name", "mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("ISC", ["isc-grant", "as-is"]),
    ("MIT", ["mit-name"]),
    ("BSD-3-Clause", ["bsd-3-clause"]),
    ("BSD-2-Clause", ["bsd-2-clause"]),
    ("ISC", ["isc"]),
    ("Apache-2.0", ["apache-2.0"]),
    ("GPL-3.0", ["gpl-3.0"]),
    ("GPL-2.0", ["gpl-2.0"]),
    ("LGPL", ["lgpl"]),
    ("AGPL-3.0", ["agpl-3.0"]),
    ("GPL", ["gpl"]),
    ("MPL-2.0", ["mpl-2.0"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-4.0"]),
    ("CC-BY-NC-ND-4.0", ["cc-by-nc-nd-4.0"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4.0"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4.0"]),
    ("CC-BY-4.0", ["cc-by-4.0"]),
    ("CC0-1.0", ["cc0-1.0"]),
    ("Unlicense", ["unlicense"]),
    ("all rights reserved", ["all-rights-reserved"]),
]

_SENTENCES = [(name, re.compile(pattern)) for name, pattern in SENTENCES.items()]
_SIGNS = ("licen", "permission", "redistribut", "as is", "rights reserved", "creative commons", "cc by", "cc-by", "cc0", "public domain", "endorse")
# Signs that begin the lines of comments.
_COMMENT = re.compile(r"^[ \t]*(?:/\*+|\*+/?|//+!?|#+|;+|--+|%+|<!--|dnl\b|rem\b)[ \t]*", re.I | re.M)
# Sentences go on over line breaks, and over colons unless a list or the conditions of a licence follow.
_END = re.compile(r"(?<!\bv)\.(?=\s)|\n\s*\n|:(?=[ \t]*\n|\s+(?:[*\u2022-]\s|The above|Redistributions))", re.I)
# Headings and notices without a full stop share a sentence with the lines after them.
_PART = re.compile(r"[;:](?=\s)|\n")
# Parts of these sentences look like the more general one.
_GENERAL = {"gpl-3.0": "gpl", "gpl-2.0": "gpl"}
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*[\w.+-]+\)*)*)", re.I)
# Sentence identifiers of SPDX identifiers, which are the same for most; all versions of the LGPL count as one.
_TAGS = {name: name for name in ("apache-2.0", "bsd-3-clause", "bsd-2-clause", "isc", "gpl-3.0", "gpl-2.0", "agpl-3.0", "mpl-2.0", "cc-by-nc-sa-4.0",
                                 "cc-by-nc-nd-4.0", "cc-by-nc-4.0", "cc-by-sa-4.0", "cc-by-4.0", "cc0-1.0", "unlicense")}
_TAGS |= {"mit": "mit-name", "gpl-1.0": "gpl", "lgpl-2.0": "lgpl", "lgpl-2.1": "lgpl", "lgpl-3.0": "lgpl"}
_TAG_END = re.compile(r"(?:-only|-or-later|\+)?\.?$")


def plain_sentence(sentence: str) -> str:
    """Lower case, without comment signs and punctuation but the dots of versions, single spaces."""
    return " ".join(re.sub(r"(?<!\d)\.|\.(?!\d)|[^\w.]+", " ", sentence.lower()).split())


def _tagged(expression: str) -> list[str]:
    """Sentence identifiers for the licences of an SPDX expression."""
    names = [_TAG_END.sub("", name) for name in re.findall(r"[\w.+-]+", expression.lower())]
    return [_TAGS[name] for name in names if name in _TAGS]


def _known(sentence: str) -> str | None:
    if not any(sign in sentence.lower() for sign in _SIGNS):
        return None
    plain = plain_sentence(sentence)
    return next((name for name, pattern in _SENTENCES if pattern.fullmatch(plain)), None)


def licence_sentences(text: str | None) -> list[str]:
    """Identifiers of the known licence sentences and SPDX tags of a text, in order."""
    lowered = (text or "").lower()
    if not any(sign in lowered for sign in _SIGNS):
        return []
    found = []
    # Every second piece is the expression of a tag.
    for i, piece in enumerate(_TAG.split(_COMMENT.sub("", text))):
        if i % 2:
            found += _tagged(piece)
            continue
        for sentence in _END.split(piece):
            whole = _known(sentence)
            parts = [_known(part) for part in _PART.split(sentence)] if _PART.search(sentence) and any(sign in sentence.lower() for sign in _SIGNS) else []
            found += [name for name in dict.fromkeys([whole, *parts]) if name and name != _GENERAL.get(whole)]
    return found


def match_rules(sentences: list[str]) -> list[str]:
    """Licences whose rules the sentence identifiers satisfy, in rule order; a sentence serves one rule."""
    left, licences = list(sentences), []
    for licence, rule in RULES:
        while True:
            places, at = [], 0
            for name in rule:
                if name not in left[at:]:
                    break
                places.append(left.index(name, at))
                at = places[-1] + 1
            if len(places) < len(rule):
                break
            licences.append(licence)
            left = [s for i, s in enumerate(left) if i not in places]
    return list(dict.fromkeys(licences))


def scan_licences(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``licence_sentences`` and ``licences`` (arrays of strings) of every whole text.

    Texts without notices, also null and empty ones, have empty arrays.  Existing columns with these
    names are replaced.
    """
    @F.pandas_udf("licence_sentences array<string>, licences array<string>")
    def scan(texts):
        import pandas as pd

        found = [licence_sentences(text) for text in texts]
        return pd.DataFrame({"licence_sentences": found, "licences": [match_rules(f) for f in found]})

    docs = docs.drop("licence_sentences", "licences")
    return docs.withColumn("_found", scan(F.col(text_column))).select(*docs.columns, "_found.*")
