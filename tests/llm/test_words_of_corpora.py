"""Importance resampling, licence notices and spelling variants against brute-force versions on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from statframe.llm import resampling
from statframe.llm.licences import PHRASES, UNREADABLE, evaluate, find_licences
from statframe.llm.resampling import drawn_documents, importance_sample
from statframe.llm.spelling import near_words, spelling_variants

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Columns that the operators make themselves must not disturb them.
ROWS = "doc_id long, text string, score string, rank int, word string, n int, buckets string"


def lower(text):
    return (text or "").encode().lower().decode()


def made_up_texts():
    """Made-up words around an apostrophe, accents and other alphabets; notices; empty, long and repeated texts."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcé1", k=draw.randint(1, 5))) for _ in range(60)] + ["ÉTÉ", "日本", "it's", "Straße-9"]
    notices = ["Under the MIT License.", "apache LICENSE,\nversion 2", "CC BY-NC 4.0", "cc by nc cc by nc", "under the mit licenses"]
    texts = [None, "", " \n\t", "!?", "one", "under the mit license"]
    texts += [draw.choice([" ", ", ", "\n"]).join(draw.choices(words + notices, k=draw.randint(1, 60))) for _ in range(70)]
    return texts + texts[-3:] + [" ".join(draw.choices(words, k=20_000)), "x" * 5_000]


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i * 7, t, "s", 1, "w", 2, "b") for i, t in enumerate(TEXTS)], ROWS).repartition(5)


def runs(text, longest):
    words = WORD.findall(lower(text))
    return words, [crc32(" ".join(words[i : i + n]).encode()) % 500 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def scores(rows, target, longest, least_words, percent):
    """What ``importance_sample`` returns, worked out one by one."""
    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(runs(text, longest)[1])
    for text in target:
        wanted.update(runs(text, longest)[1])
    s, t = corpus.total(), wanted.total()
    out = []
    for doc_id, text in rows:
        words, found = runs(text, longest)
        gain = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + 500) / ((corpus[b] + 1) * (t + 500)))) for b in found)
        weight = gain // len(found) if found else 0
        draw = int(hashlib.sha256(f"3:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None])
    open_rows = sorted((r for r in out if r[1] >= least_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    for rank, row in enumerate(open_rows[: len(open_rows) * percent // 100], 1):
        row[5] = rank
    return out


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize(("longest", "slice_bytes"), [(1, 1 << 20), (3, 1 << 20), (3, 40)])
def test_importance_sample_equals_brute_force(spark, documents, monkeypatch, longest, slice_bytes):
    monkeypatch.setattr(resampling, "SLICE_BYTES", slice_bytes)
    for text in TEXTS:
        words, found, _ = resampling.run_buckets([(text or "").encode()], longest, 500)
        assert (words[0], sorted(found.tolist())) == (len(runs(text, longest)[0]), sorted(runs(text, longest)[1]))
    target = [None, "it's été 1ab", TEXTS[30]]
    table = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    got = importance_sample(documents, table, percent=30, least_words=5, longest=longest, buckets=500, seed=3)
    assert in_order(got.collect()) == in_order(scores([(i * 7, t) for i, t in enumerate(TEXTS)], target, longest, 5, 30))
    drawn = {r["doc_id"] for r in drawn_documents(documents, got).collect()}
    assert drawn == {r["doc_id"] for r in got.filter("rank is not null").collect()} and drawn


def test_importance_sample_of_odd_rows(spark, documents):
    rows = [(None, TEXTS[20]), (None, None), (4, TEXTS[21]), (4, TEXTS[21]), (4, TEXTS[22])]
    got = importance_sample(spark.createDataFrame(rows, "doc_id long, text string"), documents.limit(0), percent=60, least_words=0, buckets=500, seed=3)
    assert in_order(got.collect()) == in_order(scores(rows, [], 1, 0, 60))
    assert importance_sample(documents.limit(0), documents).count() == 0


def test_licences_equal_brute_force(documents):
    got = {r["doc_id"]: r for r in find_licences(documents).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = WORD.findall(lower(text))
        places = {(p, k) for p in PHRASES for k in range(len(words)) if words[k : k + len(p.split())] == p.split()}
        row = got[i * 7]
        assert row["n_words"] == len(words)
        assert {(n["phrase"], n["start"]) for n in row["notices"]} == places and len(row["notices"]) == len(places)
        assert row["licences"] == sorted({PHRASES[p] for p, _ in places})


@pytest.mark.parametrize(("expression", "licences", "freedom"), [
    ("MIT", ["mit"], 1.0),
    (" MIT OR GPL-3.0-only AND CC-BY-NC-4.0", ["mit", "gpl-3", "cc-by-nc"], 1.0),
    ("(MIT OR GPL-3.0-or-later) AND CC-BY-NC-4.0 */", ["mit", "gpl-3", "cc-by-nc"], 0.2),
    ("GPL-2.0-only WITH Classpath-exception-2.0", ["gpl-2"], 0.75),
    ("LicenseRef-own AND mit", ["licenseref-own", "mit"], 0.0),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa"], 0.2),
    ("MIT OR", [UNREADABLE], 0.0), ("(MIT", [UNREADABLE], 0.0), ("MIT)", [UNREADABLE], 0.0), ("MIT GPL-2.0", [UNREADABLE], 0.0), ("", [UNREADABLE], 0.0), ("()", [UNREADABLE], 0.0),
])
def test_licence_expressions(expression, licences, freedom):
    assert evaluate(expression) == (licences, freedom)


def test_tags_and_notices_together(spark):
    # Made-up file headers.
    rows = [(1, "# spdx-license-identifier: (MIT OR Apache-2.0)\nx = 1"), (1, "// SPDX-License-Identifier: MIT\n// All rights reserved"), (None, "spdx license identifier without a sign")]
    got = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "licences", "freedom").collect()
    assert in_order(got) == in_order([(1, ["apache-2", "mit"], 1.0), (1, ["all-rights-reserved", "mit"], 0.0), (None, [], 0.0)])
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def one_apart(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("letters", ["ab", "abcdeé"])
def test_near_words_equal_brute_force(spark, letters):
    draw = random.Random(len(letters))
    words = {"".join(draw.choices(letters, k=draw.randint(4, 9))) for _ in range(400)} | {"aaaa", "aaaaa", "aaaaaa", "abababab", "babababa"}
    got = near_words(spark.createDataFrame([(w, i) for i, w in enumerate(sorted(words))], "word string, n long")).collect()
    assert len(got) == len({(r["word"], r["near"]) for r in got})
    assert {(r["word"], r["near"]) for r in got} == {(a, b) for a in words for b in words if one_apart(a, b)}


def test_spelling_joins_broadcast_no_words(spark):
    words = spark.createDataFrame([("received", 9), ("recieved", 1), ("receivd", 1)], "word string, n long")
    texts = spark.createDataFrame([(1, "received " * 9 + "receivd")], "doc_id long, text string")
    for found in (near_words(words), spelling_variants(texts, least_count=1)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_forms_and_roots(spark):
    # Made-up misspellings, each of which leads to a more frequent one.
    counts = {"received": 250, "recieved": 2, "receivd": 50, "recivd": 10, "recivdd": 2, "walked": 9, "walkad": 2, "talked": 9, "Étages": 10, "étages": 2, "short": 99}
    texts = [(None if n % 2 else n, f"{w.upper() if w.isascii() and n > 100 else w}, " * n) for w, n in counts.items()] + [(5, None), (5, "")]
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(texts, "doc_id long, text string"), least_letters=6, least_count=2, dominance=4).collect()}
    assert got == {
        "received": (None, "received", 250, 1, None),
        "recieved": (None, "recieved", 2, 0, None),
        "receivd": ("received", "received", 50, 2, 250),
        "recivd": ("receivd", "received", 10, 2, 50),
        "recivdd": ("recivd", "received", 2, 1, 10),
        "walked": (None, "walked", 9, 2, None),
        "walkad": ("walked", "walked", 2, 1, 9),
        "talked": (None, "talked", 9, 1, None),
        "Étages": (None, "Étages", 10, 1, None),
        "étages": ("Étages", "Étages", 2, 1, 10),
    }
    assert spelling_variants(spark.createDataFrame([(1, None)], "doc_id long, text string")).count() == 0


def test_clashing_columns_do_not_disturb_spelling(documents):
    words = Counter(w for t in TEXTS for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= 4)
    got = spelling_variants(documents, least_letters=4, least_count=1)
    assert {r["word"]: r["n"] for r in got.select("word", F.col("n")).collect()} == words
