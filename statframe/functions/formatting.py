"""Number-to-text formatting of coordinate pairs.

Two print styles for a pair of numbers ``(x, y)``:

* ``r`` style: whole numbers print as plain digits (``590``); the short
  scientific form (significant digits, ``e+``, two-digit exponent, e.g.
  ``1e+05``) is used when strictly shorter; a missing value prints ``NA``.
* ``py`` style: numbers print as decimals with at least one digit after the
  point (``590.0``); magnitudes of 1e16 or more use exponent form
  (``1e+16``); a missing value prints ``None``.

Both are exact for whole-valued doubles below 1e18 (the coordinates here are
integer measures); other doubles fall back to Spark's shortest round-trip
text.  The text is one SQL expression, so it runs as generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STYLES = ("r", "py")


def number_text_sql(v: str, style: str) -> str:
    """SQL text of the double-valued SQL expression ``v`` printed in ``style``."""
    if style not in STYLES:
        raise ValueError(f"style must be one of {STYLES}")
    digits = f"CAST(abs(CAST({v} AS BIGINT)) AS STRING)"
    sign = f"CASE WHEN {v} < 0 THEN '-' ELSE '' END"
    mant = f"regexp_replace({digits}, '0+$', '')"
    body = f"CASE WHEN length({mant}) > 1 THEN concat(substring({mant}, 1, 1), '.', substring({mant}, 2)) ELSE {mant} END"
    sci = f"concat({sign}, {body}, 'e+', lpad(CAST(length({digits}) - 1 AS STRING), 2, '0'))"
    if style == "r":
        whole = (
            f"CASE WHEN {v} = 0 THEN '0' WHEN length({sci}) < length({sign}) + length({digits}) "
            f"THEN {sci} ELSE concat({sign}, {digits}) END"
        )
        missing = "'NA'"
    else:
        whole = f"CASE WHEN abs({v}) >= 1e16D THEN {sci} ELSE concat({sign}, {digits}, '.0') END"
        missing = "'None'"
    is_whole = f"({v} = floor({v}) AND abs({v}) < 1e18D)"
    return f"CASE WHEN {v} IS NULL THEN {missing} WHEN {is_whole} THEN {whole} ELSE CAST({v} AS STRING) END"


def coord_text_sql(x: str, y: str, style: str) -> str:
    """SQL text of '(x, y)' for two double-valued SQL expressions."""
    return f"concat('(', {number_text_sql(x, style)}, ', ', {number_text_sql(y, style)}, ')')"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def coord_text(x: str, y: str, style: str) -> Column:
    """'(x, y)' for columns named ``x`` and ``y``, printed in ``style``."""
    return F.expr(coord_text_sql(f"CAST({_q(x)} AS DOUBLE)", f"CAST({_q(y)} AS DOUBLE)", style))


def with_coord_text(df: DataFrame, x: str, y: str, style: str, name: str) -> DataFrame:
    """Add column ``name`` = '(x, y)'; the coordinates are cast to double once, in a first projection."""
    cols = [_q(c) for c in df.columns]
    staged = df.selectExpr(*cols, f"CAST({_q(x)} AS DOUBLE) AS __cx", f"CAST({_q(y)} AS DOUBLE) AS __cy")
    return staged.selectExpr(*cols, f"{coord_text_sql('__cx', '__cy', style)} AS {_q(name)}")
