"""Key checks: values of a declared key that are null or carried by several rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Times carry their offset: two that are an hour apart at a clock change look equal without it.
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` value that is null or on two or more rows.

    ``num_rows`` counts the rows carrying it and ``num_distinct`` the
    distinct full rows among them (nulls equal nulls), so 1 means pure
    repeats.  The table is read once.  Only the key and a 256-bit digest of
    the rest of the row are shuffled, however wide the rows are, and repeats
    are counted before they move.
    """
    rest = [c for c in df.columns if c != key]
    digest = F.sha2(F.to_json(F.struct(*rest), _TIMES), 256) if rest else F.lit("")
    per_row = df.select(key, digest.alias("__row")).groupBy(key, "__row").agg(F.count(F.lit(1)).alias("__copies"))
    out = per_row.groupBy(key).agg(
        F.sum("__copies").cast("long").alias("num_rows"), F.count(F.lit(1)).cast("long").alias("num_distinct")
    )
    return out.where(F.col(key).isNull() | (F.col("num_rows") > 1))
