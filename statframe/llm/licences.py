"""Licence notices in texts, and how freely they let a text be reused.

One Aho-Corasick automaton finds notice phrases and licence tags in a text's
words.  What follows a tag is a licence expression, such as ``(MIT OR
Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``; a shunting-yard
parser orders it and evaluates it on the way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How freely each licence lets a text be reused, from 0 (not at all) to 1 (no conditions but naming the source).
FREEDOM = {
    "public-domain": 1.0, "mit": 1.0, "apache-2": 1.0, "bsd": 1.0, "isc": 1.0, "cc-by": 1.0,
    "mpl-2": 0.7, "lgpl": 0.7, "cc-by-sa": 0.6, "gpl-2": 0.5, "gpl-3": 0.5, "agpl-3": 0.4,
    "cc-by-nc": 0.2, "cc-by-nc-sa": 0.2, "cc-by-nd": 0.1, "cc-by-nc-nd": 0.1, "all-rights-reserved": 0.0,
}

# Beginnings of licence identifiers in expressions, in lower case; the longest that fits counts.
IDENTIFIERS = {
    "cc0": "public-domain", "unlicense": "public-domain", "mit": "mit", "apache-2": "apache-2", "bsd-": "bsd", "isc": "isc", "cc-by-": "cc-by",
    "mpl-2": "mpl-2", "lgpl-": "lgpl", "cc-by-sa-": "cc-by-sa", "gpl-2": "gpl-2", "gpl-3": "gpl-3", "agpl-3": "agpl-3",
    "cc-by-nc-": "cc-by-nc", "cc-by-nc-sa-": "cc-by-nc-sa", "cc-by-nd-": "cc-by-nd", "cc-by-nc-nd-": "cc-by-nc-nd",
}

# Words of notices and the licence that each names.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu affero general public license": "agpl-3",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2": "mpl-2",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "redistribution and use in source and binary forms": "bsd",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

TAGS = ("SPDX-License-Identifier:", "License-Expression:")

UNREADABLE = "unreadable-expression"
_SIGNS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_SIGNS_TO_BLANKS = bytes.maketrans(_SIGNS, b" " * len(_SIGNS))
_PART = re.compile(r"[ \t]*(?:([()])|([A-Za-z0-9][A-Za-z0-9.+:-]*))")
_RANK = {"or": 1, "and": 2, "with": 3}


def _word_line(text: bytes) -> str:
    """The words of a text in lower case, each with one space on either side."""
    line = b" " + text.lower().translate(_SIGNS_TO_BLANKS) + b" "  # of bytes: changes A-Z only
    while b"  " in line:
        line = line.replace(b"  ", b" ")
    return line.decode("utf-8", "replace")


def licence_of(identifier: str) -> str | None:
    """The licence an identifier such as ``GPL-3.0-or-later`` names; null if it is not in the table."""
    fits = [start for start in IDENTIFIERS if identifier.lower().startswith(start)]
    return IDENTIFIERS[max(fits, key=len)] if fits else None


def evaluate(expression: str) -> tuple[list[str], float]:
    """Licences named in an expression, and the freedom it leaves.

    With ``AND`` both sides bind, so the stricter counts; with ``OR`` the reader
    may choose the freer; an exception behind ``WITH`` takes away half of what is
    missing to 1.  A licence that is not in the table has freedom 0.  Reading ends at the
    first character that can't belong to an expression, such as the end of a
    comment; what is then incomplete gives ``unreadable-expression`` and 0.
    """
    labels: list[str] = []
    values: list[float] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append({"or": max(left, right), "and": min(left, right), "with": (1 + left) / 2}[operator])

    place, operand_next = 0, True
    while part := _PART.match(expression, place):
        place = part.end()
        sign, word = part[1], (part[2] or "").lower()
        if (sign == "(" or (not sign and word not in _RANK)) != operand_next:
            return [UNREADABLE], 0.0
        if sign == "(":
            waiting.append(sign)
        elif sign == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                return [UNREADABLE], 0.0
            waiting.pop()
        elif word in _RANK:
            while waiting and _RANK.get(waiting[-1], 0) >= _RANK[word]:
                apply()
            waiting.append(word)
            operand_next = True
        else:
            if not (waiting and waiting[-1] == "with"):  # behind "with" stands an exception, not a licence
                labels.append(licence_of(word) or word)
            values.append(FREEDOM.get(licence_of(word) or "", 0.0))
            operand_next = False
    if operand_next or "(" in waiting:
        return [UNREADABLE], 0.0
    while waiting:
        apply()
    return labels, values[0]


@cache
def _automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in phrases:
        found.add_word(f" {phrase} ", phrase)
    for tag in TAGS:
        found.add_word(_word_line(tag.encode()), None)
    found.make_automaton()
    return found


_TAGGED = re.compile("(?i:" + "|".join(map(re.escape, TAGS)) + r")([^\r\n]*)")


def licences_in(text: bytes, phrases: dict[str, str]) -> tuple[int, list[dict], list[str], float]:
    """Number of words, notices found, all licences, and the freedom they leave together."""
    line = _word_line(text)
    notices, tagged = [], False
    words = at = 0
    for end, phrase in _automaton(tuple(phrases)).iter(line):
        words += line.count(" ", at, end)  # words that end before ``end``, plus one for the leading space
        at = end
        if phrase is None:
            tagged = True
        else:
            notices.append({"phrase": phrase, "licence": phrases[phrase], "start": words - 1 - phrase.count(" ")})
    words += line.count(" ", at) - 1
    labels = {n["licence"] for n in notices}
    freedom = [FREEDOM.get(x, 0.0) for x in labels]
    if tagged:
        for match in _TAGGED.finditer(text.decode("utf-8", "replace")):
            named, left = evaluate(match[1])
            labels.update(named)
            freedom.append(left)
    return words, notices, sorted(labels), min(freedom, default=0.0)


def find_licences(documents: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Licence notices and expressions of every whole text.

    Returns per row doc_id, n_words, ``notices`` (phrase, licence, and the
    number of its first word, from 0, in order of their ends), ``licences``
    (distinct and sorted, those of expressions included) and ``freedom``:
    that of the strictest notice or expression, since all of them bind.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not looked
    at.  A text without any notice has freedom 0, as nothing permits its
    reuse; a null or empty text has no words.  Each row stands for itself, so
    ids may be null or repeated.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("phrase", pa.string()), ("licence", pa.string()), ("start", pa.int64())]))
        for batch in batches:
            made = [licences_in(t or b"", phrases) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            words, notices, labels, freedom = ([m[i] for m in made] for i in range(4))
            columns = [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(notices, kind), pa.array(labels, pa.list_(pa.string())), pa.array(freedom, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "notices", "licences", "freedom"])

    schema = "doc_id long, n_words long, notices array<struct<phrase: string, licence: string, start: long>>, licences array<string>, freedom double"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, schema)
