"""From raw documents to packed training sequences, in stages that are each written to a table.

Documents of poor quality go, one document of each group of near duplicates
stays, documents with benchmark passages go, secrets are masked, and what is
left is packed into sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm.decontamination import contamination
from statframe.llm.jobs import LEAST_QUALITY, SEQUENCE_TOKENS, tokenizer_path
from statframe.llm.near_duplicates import near_duplicate_groups
from statframe.llm.packing import packed_documents
from statframe.llm.quality import quality_scores
from statframe.llm.secret_scan import find_secrets, redact
from statframe.llm.tables import read_table, small_side, stored
from statframe.session import checkpoint_root


def text_id() -> Column:
    """A digest that names the text of a row, whatever its ``doc_id``: that may be null or shared."""
    return F.sha2(F.col("text").cast("binary"), 256)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_scores(docs, read_table(spark, sf_dir, "labels")).filter(F.col("score") >= LEAST_QUALITY).drop("score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, and of rows that share it the first.

    Rows are numbered and stored first, since ids may be null or shared.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "documents", "zstd")
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "document.text"))
    groups = stored(groups.select(F.col("doc_id").alias("row"), "component_id"), "near-copies")
    shared = groups.groupBy("component_id").count().filter("count > 1").select("component_id")
    copies = groups.join(small_side(shared), "component_id").join(rows.select("row", F.col("document.doc_id").alias("id")), "row")
    copies = stored(copies.select("component_id", F.struct(F.col("id").isNull().alias("unnamed"), "id", "row").alias("place")), "copies")
    first = copies.groupBy("component_id").agg(F.min("place").alias("first"))
    dropped = copies.join(small_side(first), "component_id").filter("place.row != first.row").select("place.row")
    return rows.join(small_side(dropped), "row", "left_anti").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    checked = contamination(docs.select(text_id().alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    found = stored(checked.filter("contaminated").select(F.col("doc_id").alias("text_id")), "contaminated").distinct()
    return docs.select(F.struct("*").alias("document"), text_id().alias("text_id")).join(small_side(found), "text_id", "left_anti").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    spans = stored(find_secrets(docs.select(text_id().alias("doc_id"), "text")).filter("size(spans) > 0"), "secrets")
    found = spans.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("text_id"), "spans")
    joined = docs.select(F.struct("*").alias("document"), text_id().alias("text_id")).join(small_side(found), "text_id", "left")
    masked = joined.select("document", F.when(F.col("spans").isNotNull(), redact(F.col("document.text"), F.col("spans"))).alias("masked"))
    changed = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("masked").cast(docs.schema["n_chars"].dataType)
    hidden = F.col("masked").isNotNull()
    return masked.select([(F.when(hidden, changed[c]).otherwise(F.col("document")[c]) if c in changed else F.col("document")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: the token ids of each piece of each document, and where in which sequence they lie."""
    return packed_documents(docs, tokenizer_path(), 0, SEQUENCE_TOKENS, with_ids=True)[1]


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``, each to what the one before it wrote."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        made = stage(spark, docs, sf_dir)
        made.write.parquet(path)
        docs = spark.read.schema(made.schema).parquet(path)
    return docs
