"""Group keys that survive Python steps unchanged.

A nullable integer column becomes floating point in pandas, which rounds large
ids.  So a group's key columns travel as one text column and come back as they
were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "__group"
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def packed(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``df`` with the columns ``groups`` as one text column (never null)."""
    return df.withColumn(KEY, F.to_json(F.struct(*groups), _TIMES)).drop(*groups)


def unpacked(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """The reverse of ``packed``: key columns first, then the others."""
    key = F.from_json(KEY, T.StructType([T.StructField(f.name, f.dataType) for f in fields]), _TIMES)
    others = [c for c in df.columns if c != KEY]
    return df.withColumn(KEY, key).select(*[F.col(KEY)[f.name].alias(f.name) for f in fields], *others)
