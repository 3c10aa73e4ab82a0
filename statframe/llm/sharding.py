"""Shards that all carry the corpus mixture, by proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.tables import numbered, small_side


def interleaved_shards(documents: DataFrame, shards: int, seed: int = 0, stratum: str = "source", key: str = "doc_id") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in it, without gaps) to every row.

    Rows are shuffled within their stratum by a seeded hash of ``key``.  The
    ``i``-th of a stratum's ``n`` rows gets the fractional rank
    ``(i + 1/2) / n``.  All rows sorted by that rank carry the mixture of the
    strata at every point, so equal cuts give shards whose sizes differ by one
    row at most and whose share of each stratum is in proportion.

    A null stratum is one of its own.  Rows that share a key are separate rows
    and may go to different shards.  Columns named ``shard`` or ``slot`` are
    replaced; all others are kept.  Both sorts move every column: pass a narrow
    frame and join the texts on afterwards where that is cheaper.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns if c not in ("shard", "slot")]).alias("row"),
        F.col(stratum).cast("string").alias("stratum"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("draw"),
    )
    ranked = numbered(rows, [F.col("stratum"), F.col("draw")], "position", "strata")
    strata = ranked.groupBy("stratum").agg(F.min("position").alias("first"), F.count("*").alias("n")).withColumnRenamed("stratum", "own")
    ranked = ranked.join(small_side(strata), F.col("stratum").eqNullSafe(F.col("own")))
    ranked = ranked.select("row", "stratum", "draw", ((F.col("position") - F.col("first") + 0.5) / F.col("n")).alias("fraction"))
    mixed = numbered(ranked, [F.col("fraction"), F.col("stratum"), F.col("draw")], "position", "mixture")
    total = mixed.count()
    # Shard s begins at the smallest position p with p * shards >= s * total.
    mixed = mixed.withColumn("shard", F.expr(f"position * {shards} div {max(total, 1)}"))
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return mixed.select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("position") - start).alias("slot"))
