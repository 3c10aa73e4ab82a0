"""Declared schemas of the raw tables and a reader that enforces them.

Each raw table is a Parquet dataset ``<folder>/<name>.parquet``.  Reading with
the declared schema (instead of inferring it) keeps types fixed, lets Spark
prune columns and push filters into the scan, and fails loudly when a file
drifts from its declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S, _TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "census_records": _schema(
        ("record_id", _L), ("person_id", _L), ("state", _S), ("survey_year", _I),
        ("recorded_at", _TS), ("age", _I), ("hours", _I), ("bachelor", _I),
        ("married", _I), ("earns", _I), ("occupation", _S), ("weight", _D),
    ),
    "house_listings": _schema(
        ("listing_id", _L), ("zip", _S), ("bedroom", _I), ("bath", _D), ("size", _I),
        ("lot", _I), ("tax", _I), ("price", _I), ("listed_at", _TS),
    ),
    "heart_patients": _schema(
        ("patient_id", _L), ("clinic", _S), ("second_attack", _I), ("treatment", _I),
        ("trait_anxiety", _I), ("admitted_at", _TS),
    ),
    "assay_vectors": _schema(
        ("sample_id", _L), ("batch", _S), ("features", T.ArrayType(_D, True)), ("measured_at", _TS),
    ),
    "reading_pairs": _schema(
        ("pair_id", _L), ("station", _S), ("series_a", T.ArrayType(_I, True)),
        ("series_b", T.ArrayType(_I, True)), ("read_at", _TS),
    ),
    "sentences": _schema(
        ("sentence_id", _L), ("source", _S), ("words", _S), ("written_at", _TS),
    ),
}


def table_file(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_file(folder, name))
