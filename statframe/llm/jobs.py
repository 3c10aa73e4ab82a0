"""Each operator applied to the corpus tables of a folder, with production parameters.

Every function takes the session and a folder that holds ``documents.parquet``
and its sister tables, and returns a DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm import packing, sharding, token_files
from statframe.llm.decontamination import contamination
from statframe.llm.licences import find_licences
from statframe.llm.near_duplicates import near_duplicate_groups
from statframe.llm.neighbours import nearest_neighbours
from statframe.llm.quality import quality_scores
from statframe.llm.repeats import without_repeats
from statframe.llm.resampling import importance_sample
from statframe.llm.secret_scan import described, find_secrets
from statframe.llm.tables import read_table
from statframe.session import checkpoint_root

TOKENIZER = "word_bpe_49k.json"
LEAST_QUALITY = 0.3
SHARDS = 8
SEQUENCE_TOKENS = 2048
# Notices that are counted and placed by themselves.
COUNTED_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token-id files and read back where each document lies in them."""
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path(), end_id=1)
    return token_files.read_documents(spark, path)


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal row counts, each with the corpus' mixture of sources."""
    texts = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, folder, "documents").select("doc_id", "source", (F.octet_length(texts) + 1).cast("long").alias("size"), F.crc32(texts.cast("binary")).alias("text_crc32"))
    placed = sharding.interleaved_shards(rows, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.packed_documents(read_table(spark, folder, "documents"), tokenizer_path(), 0, SEQUENCE_TOKENS)[1]


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, and which one of the group to keep."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages that occur earlier are removed."""
    kept = without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and in which items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts and a digest of the known forms, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    kinds = F.col("spans")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts, F.sha2(described(known).cast("binary"), 256).alias("base_sha256"), described(F.col("spans")).alias("spans"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality_scores(documents, read_table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents of 20 words or more, preferring words that benchmarks use."""
    drawn = importance_sample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in each document, where three common notices stand, and how freely the text may be reused."""
    found = find_licences(read_table(spark, folder, "documents"))
    counted = F.filter("notices", lambda notice: notice["phrase"].isin(*COUNTED_NOTICES))
    found = found.withColumn("counted", counted)
    starts = F.col("counted")["start"]
    return found.select(
        "doc_id",
        "n_words",
        F.size("counted").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.col("counted")["licence"])), ",").alias("base_labels"),
        F.array_join("licences", ",").alias("labels"),
        F.col("freedom").alias("score"),
    )
