"""Jobs over ``sentences``: the word table, part-of-speech tags and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statframe.operators.keys import key_violations
from statframe.operators.tokens import pos_tag, tokenize
from statframe.sources import SCHEMAS, read_table, save_table, table_file
from statframe.streaming.jobs import stream_tokens


def sentences(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sentences")


def sentence_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(sentence_id, position, word) for every word of every text; saved as the token table."""
    return save_table(tokenize(sentences(spark, folder), "sentence_id", "words"), "sentence_tokens")


def sentence_pos_tags(spark: SparkSession, folder: str) -> DataFrame:
    """(id, word, pos) for every word of every text."""
    tagged = pos_tag(tokenize(sentences(spark, folder), "sentence_id", "words"))
    return tagged.select(tagged["sentence_id"].alias("id"), "word", "pos")


def sentence_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Sentence ids that are null or carried by more than one row."""
    return key_violations(sentences(spark, folder), "sentence_id")


def sentence_tokens_streaming(spark: SparkSession, folder: str) -> DataFrame:
    """The token table built incrementally from sentences read as a stream."""
    source = table_file(folder, "sentences")
    return stream_tokens(spark, source, SCHEMAS["sentences"], "sentence_id", "words", "sentence_tokens_stream")


# Expected-result SQL (DuckDB dialect): the word table and the key check.
SENTENCE_TOKENS_SQL = r"""
WITH w AS (
  SELECT sentence_id, regexp_extract_all(words, '[\pL\pM\p{Nd}]+(?:[''’][\pL\pM\p{Nd}]+)*') AS ws
  FROM sentences
)
SELECT sentence_id, (generate_subscripts(ws, 1) - 1)::INTEGER AS position, unnest(ws) AS word
FROM w
"""

SENTENCE_KEY_VIOLATIONS_SQL = """
WITH per_row AS (SELECT *, count(*) AS copies FROM sentences GROUP BY ALL)
SELECT sentence_id, sum(copies)::BIGINT AS num_rows, count(*)::BIGINT AS num_distinct
FROM per_row
GROUP BY sentence_id
HAVING sentence_id IS NULL OR sum(copies) > 1
"""
