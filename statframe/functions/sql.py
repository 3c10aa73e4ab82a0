"""The per-row functions as named SQL functions.

``register_functions(spark)`` defines them as session-temporary SQL
functions (``CREATE TEMPORARY FUNCTION ... RETURN``).  Spark inlines a SQL
function's body into the calling plan, so a call such as
``SELECT coord_r(tax, size) FROM listings`` runs as generated JVM code, with
no Python worker.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from statframe.functions.formatting import coord_text_sql


_NON_NULL = "filter(a, x -> x IS NOT NULL)"

FUNCTIONS = {
    "coord_r": ("x DOUBLE, y DOUBLE", "STRING", coord_text_sql("x", "y", "r")),
    "coord_py": ("x DOUBLE, y DOUBLE", "STRING", coord_text_sql("x", "y", "py")),
    "array_mean": (
        "a ARRAY<DOUBLE>", "DOUBLE",
        f"CASE WHEN size({_NON_NULL}) > 0 THEN aggregate({_NON_NULL}, 0D, (acc, x) -> acc + x) / size({_NON_NULL}) END",
    ),
    "array_stddev": (
        "a ARRAY<DOUBLE>", "DOUBLE",
        "CASE WHEN m.n > 1 THEN sqrt(m.m2 / (m.n - 1)) END".replace(
            "m.", f"aggregate({_NON_NULL}, named_struct('n', 0L, 'mean', 0D, 'm2', 0D), (s, x) -> named_struct("
            "'n', s.n + 1, 'mean', s.mean + (x - s.mean) / (s.n + 1), "
            "'m2', s.m2 + (x - s.mean) * (x - (s.mean + (x - s.mean) / (s.n + 1)))))."
        ),
    ),
    "array_add": ("a ARRAY<BIGINT>, b ARRAY<BIGINT>", "ARRAY<BIGINT>", "CASE WHEN size(a) = size(b) THEN zip_with(a, b, (x, y) -> x + y) END"),
    "array_sub": ("a ARRAY<BIGINT>, b ARRAY<BIGINT>", "ARRAY<BIGINT>", "CASE WHEN size(a) = size(b) THEN zip_with(a, b, (x, y) -> x - y) END"),
    "squared_dist": (
        "a ARRAY<DOUBLE>, b ARRAY<DOUBLE>", "DOUBLE",
        "CASE WHEN size(a) = size(b) THEN aggregate(zip_with(a, b, (x, y) -> (x - y) * (x - y)), 0D, (acc, v) -> acc + v) END",
    ),
    "array_pair_sum": (
        "a ARRAY<DOUBLE>, b ARRAY<DOUBLE>", "DOUBLE",
        "aggregate(filter(a, x -> x IS NOT NULL), 0D, (acc, x) -> acc + x) + aggregate(filter(b, x -> x IS NOT NULL), 0D, (acc, x) -> acc + x)",
    ),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Define every function above in ``spark``'s session; returns their names."""
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(FUNCTIONS)
