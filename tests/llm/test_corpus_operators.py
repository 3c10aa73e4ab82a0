"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statframe.llm import chat, jobs, packing, token_files
from statframe.llm.components import connected_components
from statframe.llm.decontamination import contamination
from statframe.llm.encoding import TextEncoder
from statframe.llm.groups import group_links
from statframe.llm.near_duplicates import near_duplicate_groups
from statframe.llm.neighbours import nearest_neighbours
from statframe.llm.quality import quality_scores
from statframe.llm.repeats import without_repeats
from statframe.llm.secret_scan import find_secrets, randomness, redact
from statframe.llm.sharding import interleaved_shards

DOCS = "doc_id long, text string, source string, start int"


def make_texts() -> list:
    """Made-up texts: random words, near and exact copies, a shared passage, odd and very long ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(400)]
    texts = [None, "", " \t\n", "one", "one", "ONE two", "Ünïcode, ß\x0bλόγος  日本語 tail.", "J̌ ǰ AKIA <|endoftext|> it's 3.14!!"]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(60)]
    base = rng.choices(vocabulary, k=90)
    for changes in range(12):
        copy = list(base)
        for place in rng.sample(range(90), changes):
            copy[place] = rng.choice(vocabulary)
        texts.append(" ".join(copy).capitalize())
    texts += [texts[-1]] * 3 + [" ".join([*rng.choices(vocabulary, k=10), *base[20:60], *rng.choices(vocabulary, k=10)]), "again " * 70, " ".join(rng.choices(vocabulary, k=9000))]
    return texts


TEXTS = make_texts()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 3, t, ["a", "b", None, "a"][i % 4], i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], DOCS)


def blank_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def test_patterned_long_words_keep_their_own_ids():
    """Two made-up words that a polynomial modulo 2^64 can't tell apart: b stands at the places of odd, or even, bit count."""
    odd = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    texts = [odd, odd.translate(str.maketrans("ab", "ba")), odd.upper()]
    path = jobs.tokenizer_path()
    ids, offsets = TextEncoder(path).encode(pa.array(texts), 0)
    tokenizer = Tokenizer.from_file(path)
    for text, a, b in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert ids[a:b].tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_word_cache_gives_the_tokenizers_own_ids():
    path = jobs.tokenizer_path()
    encoder, plain = TextEncoder(path), Tokenizer.from_file(path)
    for text in [*TEXTS, "J̌", "ǰ", "İstanbul ΑΣ.", "a<|ENDOFTEXT|>b", "(x) x's 's x'", "½² x² ﬁ"]:
        ids, offsets = encoder.encode(pa.array([text], pa.string()), 7)
        assert ids.tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 7]
        assert offsets.tolist() == [0, len(ids)]


@pytest.mark.parametrize("values", [[0], [5], [1, 1, 1, 9], list(range(0, 7000, 7)), [3, 3, 3, 1 << 40], sorted(random.Random(1).choices(range(10**6), k=2000))])
def test_elias_fano_round_trip(values):
    coded = token_files.EliasFano.of(np.array(values))
    assert coded.values().tolist() == values
    assert [coded.select(i) for i in range(len(values))] == values


def test_token_files_hold_every_document_in_order(spark, documents, no_documents, tmp_path):
    plain = Tokenizer.from_file(jobs.tokenizer_path())
    token_files.write_token_files(documents, f"{tmp_path}/ids", jobs.tokenizer_path(), 1)
    found = sorted(map(tuple, token_files.read_documents(spark, f"{tmp_path}/ids").collect()))
    start, expected = 0, []
    for i, text in enumerate(TEXTS):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((i * 3, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found == expected
    token_files.write_token_files(no_documents, f"{tmp_path}/none", jobs.tokenizer_path(), 1)
    assert token_files.read_documents(spark, f"{tmp_path}/none").count() == 0


def test_packing_fills_sequences_without_gaps(documents, no_documents):
    pieces, places = packing.packed_documents(documents, jobs.tokenizer_path(), 0, 256)
    rows = places.toPandas().sort_values("offset")
    assert rows["length"].between(1, 256).all()
    for _, sequence in rows.groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 256
    assert rows["sequence_id"].nunique() <= 11 / 9 * rows["length"].sum() / 256 + 1  # best-fit decreasing's bound
    whole = {r["sequence_id"]: r["ids"] for r in packing.sequences(pieces, places).collect()}
    ids = {(r["doc_id"], r["piece"]): r["ids"] for r in pieces.collect()}
    for row in rows.itertuples():
        assert whole[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)] == ids[row.doc_id, row.piece]
    assert packing.packed_documents(no_documents, jobs.tokenizer_path())[1].count() == 0


def test_best_fit_runs_match_one_by_one_best_fit():
    rng = random.Random(3)
    for _ in range(40):
        lengths = sorted(rng.choices(range(1, 33), k=rng.randint(1, 200)), reverse=True)
        gaps: list[int] = []
        for length in lengths:
            fitting = [g for g in gaps if g >= length]
            gap = min(fitting) if fitting else 32
            if fitting:
                gaps.remove(gap)
            gaps.append(gap - length)
        runs = packing.best_fit_runs({n: lengths.count(n) for n in set(lengths)}, 32)
        ends = [*runs[1:, 0], len(lengths)]
        used = {r[1] + i // r[2] for r, end in zip(runs, ends, strict=True) for i in range(end - r[0])}
        assert len(used) == len(gaps)


def test_near_duplicates_match_all_pairs(documents, no_documents):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = blank_words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i * 3] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = {r["doc_id"]: tuple(r)[1:] for r in near_duplicate_groups(documents).collect()}
    assert found == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}
    assert near_duplicate_groups(no_documents).count() == 0


def test_links_within_large_groups_reach_everything(spark):
    """Made-up places on a line; two are linked if they are at most 3 apart."""

    def compare(block):
        places = np.array([int(v) for v in block.column("place").to_pylist()])
        return lambda i, others: np.abs(places[others] - places[i]) <= 3

    rng = random.Random(8)
    places = {0: [rng.randrange(4) for _ in range(60)], 1: [3 * i for i in range(70)], 2: [10 * (i % 9) for i in range(50)], 3: [0, 2], 4: [0, 9], 5: [7]}
    rows = [(g, 1000 * g + i, str(v).encode()) for g, values in places.items() for i, v in enumerate(values)]
    links = group_links(spark.createDataFrame(rows, "team long, id long, place binary"), "team", "id", "place", compare, 4)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    expected = {i: 0 for i in range(60)} | {1000 + i: 1000 for i in range(70)} | {2000 + i: 2000 + i % 9 for i in range(50)} | {3000: 3000, 3001: 3000}
    assert found == expected


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}


def test_repeated_windows_stay_once(documents, no_documents):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        words, gone = blank_words(text), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected[i * 3] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    assert sum(x[2] for x in expected.values()) > 500
    assert {r["doc_id"]: tuple(r)[1:] for r in without_repeats(documents).collect()} == expected
    assert without_repeats(no_documents).count() == 0


def test_contamination_marks_exactly_the_benchmark_windows(spark, documents, no_documents):
    long = blank_words(TEXTS[-1])
    items = [(1, " ".join(long[50:75]).upper()), (2, "ONE"), (2, "again again"), (3, None), (4, "..."), (5, " ".join(long[8990:])), (None, "one"), (6, " ".join(long[100:109]) + " zz")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k : k + 10])].add(item)
    expected = {}
    for i, text in enumerate(TEXTS):
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(own[k : k + size])]
        expected[i * 3] = (len(own), len(hit), sorted(str(x) for x in found if x is not None), bool(hit))
    assert {r["doc_id"]: tuple(r)[1:] for r in contamination(documents, benchmark).collect()} == expected
    assert contamination(no_documents, benchmark).count() == 0
    assert contamination(documents, benchmark.limit(0)).filter("contaminated").count() == 0


def test_chat_windows_restore_every_turn(spark):
    # Made-up turns: control strings, odd roles, repeated rows, long texts and empty ones.
    rows = [(1, 0, "system", "be <|im_end|>\n brief"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<\\|im_start|> <<SYS>> [\\\\/INST]")]
    rows += [(2, i, "assistant" if i % 2 else "user", f"turn {i} " + "word " * (i * 7 % 90)) for i in range(60)]
    rows += [(3, None, None, None), (3, 1, "assistant", None), (3, 1, "assistant", "x\ny"), (3, 1, "assistant", "x\ny"), (4, 0, "tool \n&", "日本語"), (5, 0, "assistant", "long " * 3000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(turns, budget=200, history=120)
    back = {r["conv_id"]: r for r in chat.read_conversations(windows).collect()}
    for conversation in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conversation), key=lambda r: (r[1] is not None, r[1], r[2] or "", r[3] or ""))
        assert [tuple(t) for t in back[conversation]["turns"]] == [(r[2] or "", r[3] or "") for r in own]
        assert back[conversation]["targets"] == [r[3] or "" for r in own if r[2] == "assistant"]
    made = windows.filter("conv_id = 2").collect()
    assert len(made) > 5
    assert made[0]["n_repeated"] == 0 and sum(r["n_repeated"] > 0 for r in made) > 3
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_shards_carry_the_mixture(documents, no_documents):
    rows = interleaved_shards(documents, 4).toPandas()
    assert len(rows) == len(TEXTS)
    sizes = rows.groupby("shard")["slot"].agg(["count", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    share = rows.fillna({"source": "none"}).groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (share.max(axis=1) - share.min(axis=1)).max() <= 2
    assert interleaved_shards(no_documents, 4).count() == 0


def test_secrets_have_exact_spans(spark, no_documents):
    # Made-up credentials.
    key, digest, mixed = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "x9Kq2LmXz81TyWv0BnR4sDfG7hJ"
    texts = [
        f'é {key} and password = "hunter2hunter2" token: abc',
        f"token = token: abcdefghijk {digest}\n{mixed}",
        "internationalizationally ==================== 2024-01-02-2024-01-03",
        f"API-key SECRET={digest}",
        None,
        "",
    ]
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0] == [("access", 2, 22), ("assign", 27, 27 + len('password = "hunter2hunter2'))]
    assert found[1] == [("hex", 27, 59), ("random", 60, 60 + len(mixed))]
    assert [found[i] for i in (2, 4, 5)] == [[], [], []]
    assert [s[0] for s in found[3]] == ["assign", "hex"]
    hidden = spark.createDataFrame([(texts[3], [(8, 47), (15, 47)])], "text string, spans array<struct<start:bigint,end:bigint>>")
    assert hidden.select(redact(F.col("text"), F.col("spans"))).first()[0] == "API-key [secret]"
    assert find_secrets(no_documents).count() == 0
    scores = spark.createDataFrame([(mixed,), ("Donaudampfschifffahrtsgesellschaft",)], "t string").select(randomness(F.col("t"))).collect()
    assert scores[0][0] > 20 > 1 > scores[1][0]


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in rng.standard_normal((1500, 24))]
    vectors[100:160] = [vectors[0]] * 60  # one vector many times
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, query string")
    found = defaultdict(list)
    for r in nearest_neighbours(rows, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    units = np.array(vectors, np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    hits = 0
    for query in range(0, 1500, 50):
        cosine = np.round(units @ units[query], 12)
        cosine[query] = -9
        best = np.lexsort((np.arange(1500), -cosine))[:5].tolist()
        hits += len({i for i, _ in found[query]} & set(best))
        assert all(abs(s - cosine[i]) < 1e-9 for i, s in found[query])
    assert len(found) == 30 and hits >= 0.9 * 150
    assert [i for i, _ in found[0]] == [100, 101, 102, 103, 104]
    assert nearest_neighbours(rows.limit(0), F.lit(True)).count() == 0


def test_neighbours_of_few_different_vectors_are_all_found(spark):
    rng = np.random.default_rng(4)
    few = rng.standard_normal((4, 64)).tolist()
    for vectors in ([[1.0] + [0.0] * 63, [0.01, 1.0] + [0.0] * 62], few, [few[0]] * 3 + few[1:3]):
        rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
        found = nearest_neighbours(rows, F.lit(True)).collect()
        assert {(r["query_id"], r["vec_id"]) for r in found} == {(a, b) for a in range(len(vectors)) for b in range(len(vectors)) if a != b}


def test_quality_scores_separate_held_out_rows(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    scored = jobs.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out").toPandas()
    assert scored["score"].between(0, 1).all()
    good, bad = scored[scored["quality"] == 1], scored[scored["quality"] == 0]
    assert good["predicted"].mean() > 0.97 and bad["predicted"].mean() < 0.25
    assert abs(scored["score"].mean() - scored["quality"].mean()) < 0.03


def test_quality_without_labels_is_constant(documents, no_documents):
    labels = documents.select("doc_id", F.lit(None).cast("int").alias("quality"))
    assert {r["score"] for r in quality_scores(documents, labels).collect()} == {0.5}
    assert quality_scores(no_documents, labels).count() == 0


def test_pipeline_stages_keep_clean_documents(spark):
    import corpus_pipeline

    folder = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    before = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.run(spark, folder).select("doc_id").distinct().count()
    assert 0.6 * before.count() < kept < before.count()
    masked = corpus_pipeline.mask_secrets(spark, before, folder)
    assert masked.columns == before.columns and masked.count() == before.count()
    assert masked.filter(F.col("text").rlike("AKIA[A-Z0-9]{12,}")).count() == 0
    unchanged = masked.join(before.withColumnRenamed("text", "old"), "doc_id").filter("text <=> old").count()
    assert unchanged > 0.9 * before.count()


def test_pipeline_ends_with_the_tokens_of_each_sequence(spark):
    import corpus_pipeline

    # Made-up rows, one without an id and two that share one.
    texts = [(1, "one two three"), (None, "four five"), (2, "six"), (2, "seven " * 3000), (3, None)]
    rows = corpus_pipeline.pack_sequences(spark, spark.createDataFrame(texts, "doc_id long, text string"), "").collect()
    sequences = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert len(sequences[r["sequence_id"]]) == 4 * r["offset"]
        sequences[r["sequence_id"]] += r["ids"]
    plain = Tokenizer.from_file(jobs.tokenizer_path())
    expected = sorted(i for _, text in texts for i in [*plain.encode(text or "", add_special_tokens=False).ids, 0])
    assert sorted(np.frombuffer(b"".join(sequences.values()), "<u4").tolist()) == expected


def test_secrets_are_masked_without_unique_ids(spark):
    import corpus_pipeline

    # Made-up credentials, in rows without an id and in rows that share one.
    key = "AKIA" + "Q7" * 8
    rows = [(None, f"a {key}", 22, "x"), (1, f"{key} b", 22, "x"), (1, f"long before {key}", 32, "y"), (1, f"{key} b", 22, "x"), (2, "plain", 5, None), (None, None, None, "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, spans string")
    masked = corpus_pipeline.mask_secrets(spark, documents, "")
    assert masked.dtypes == documents.dtypes
    expected = [(None, "a [secret]", 10, "x"), (1, "[secret] b", 10, "x"), (1, "long before [secret]", 20, "y"), (1, "[secret] b", 10, "x"), *rows[4:]]
    assert sorted(map(tuple, masked.collect()), key=str) == sorted(expected, key=str)


def test_copies_and_benchmark_passages_go_without_unique_ids(spark, tmp_path):
    import corpus_pipeline

    copied, other = " ".join(f"w{i}" for i in range(40)), " ".join(f"v{i}" for i in range(40))
    rows = [(None, copied, 0), (7, copied, 1), (5, copied + " end", 2), (5, copied, 3), (None, other, 4), (None, other, 5), (5, "alone here", 6), (None, None, 7), (None, None, 8)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row int").coalesce(1)
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted(r["row"] for r in kept.collect()) == [2, 4, 6, 7, 8]

    spark.createDataFrame([(1, other)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_contaminated(spark, documents, str(tmp_path))
    assert clean.columns == documents.columns
    assert sorted(r["row"] for r in clean.collect()) == [0, 1, 2, 3, 6, 7, 8]


def test_digest_of_no_items_is_that_of_an_empty_string(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    row = jobs.benchmark_contamination(spark, folder).filter("not contaminated").first()
    assert row["items_sha256"] == hashlib.sha256(b"").hexdigest()


def test_packing_in_place_keeps_the_ids_and_laws(documents, no_documents):
    """Pieces that are ranked where they lie fill sequences as well as sorted ones, and carry their own ids."""
    pieces, places = packing.packed_documents(documents, jobs.tokenizer_path(), 0, 256, with_ids=True)
    rows = places.collect()
    _, sorted_places = packing.packed_documents(documents, jobs.tokenizer_path(), 0, 256)
    own = {(r["doc_id"], r["piece"]): bytes(r["ids"]) for r in pieces.collect()}
    assert len(rows) == len(own) and all(own[r["doc_id"], r["piece"]] == bytes(r["ids"]) and len(r["ids"]) == 4 * r["length"] for r in rows)
    ends = defaultdict(int)
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
    assert max(ends.values()) <= 256 and len(ends) == sorted_places.select("sequence_id").distinct().count()
    assert packing.packed_documents(no_documents, jobs.tokenizer_path(), with_ids=True)[1].count() == 0
