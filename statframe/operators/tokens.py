"""Corpus jobs: one row per word, and part-of-speech tags for each word."""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.functions.text import words

# Closed-class English words and their Penn Treebank tags.
LEXICON = {
    "DT": "a an the this that these those every each either neither another all both some any no half",
    "PRP": "i you he she it we they me him her us them myself yourself himself herself itself ourselves themselves",
    "PRP$": "my your his its our their mine yours ours theirs",
    "IN": "of in on at by for with from into onto about above below over under after before between through during "
          "without within across against among around behind beyond near since until upon toward towards "
          "because although though while whether unless than like per via",
    "TO": "to",
    "CC": "and or but nor yet plus",
    "MD": "can could will would shall should may might must",
    "VBZ": "is has does",
    "VBP": "am are have do",
    "VBD": "was were had did",
    "VB": "be",
    "VBN": "been",
    "VBG": "being",
    "RB": "not never very too also just only then there here now again always often soon already still even quite",
    "WP": "who whom what",
    "WP$": "whose",
    "WDT": "which",
    "WRB": "where when why how",
    "UH": "oh yes hello hi wow ok okay",
}


def _lexicon_map() -> Column:
    pairs = [(w, tag) for tag, ws in LEXICON.items() for w in ws.split()]
    return F.create_map(*chain.from_iterable((F.lit(w), F.lit(t)) for w, t in pairs))


def tokenize(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, position, word): one row per word of each row's text, positions from 0.

    Repeated rows give their words again; null, empty or blank texts give no
    rows.  Runs as a regular-expression extraction and a generator inside the
    scan's stage: no shuffle, no Python.
    """
    return df.select(F.col(id_col), F.posexplode(words(text_col)).alias("position", "word"))


def pos_tag(tokens: DataFrame, word_col: str = "word", position_col: str = "position") -> DataFrame:
    """Add ``pos``, a Penn Treebank tag from a closed-class lexicon and word-shape rules.

    Closed-class words are looked up in a fixed map; other words are tagged
    by shape: numbers CD; contractions by their ending (n't RB, 'll and 'd
    MD, 're, 've and 'm VBP); capitalised words after the first position NNP,
    then suffixes (-ly RB, -ing VBG, -ed VBD, adjective endings JJ, plural -s
    NNS), else NN.  The lexicon is a literal map inside the projection and
    the shape rules are plain string tests, so tagging adds no join, no
    shuffle and one regular expression per word.
    """
    w = F.col(word_col)
    low = F.lower(w)
    first = F.substring(w, 1, 1)
    known = F.try_element_at(_lexicon_map(), low)
    n = F.length(low)

    def ends(suffix: str, min_len: int) -> Column:
        return low.endswith(suffix) & (n >= F.lit(min_len))

    adjective = reduce(lambda a, b: a | b, [ends(x, len(x) + 2) for x in ("able", "ible", "ful", "ous", "ive", "less", "ical", "ish")])
    apostrophe = F.regexp_replace(low, "’", "'")
    shape = (
        F.when(w.rlike(r"^\p{Nd}+(['’]\p{Nd}+)*$"), F.lit("CD"))
        .when(apostrophe.endswith("n't"), F.lit("RB"))
        .when(apostrophe.endswith("'ll") | apostrophe.endswith("'d"), F.lit("MD"))
        .when(apostrophe.endswith("'re") | apostrophe.endswith("'ve") | apostrophe.endswith("'m"), F.lit("VBP"))
        .when((F.col(position_col) > 0) & (first != F.lower(first)), F.lit("NNP"))
        .when(ends("ly", 4), F.lit("RB"))
        .when(ends("ing", 5), F.lit("VBG"))
        .when(ends("ed", 4), F.lit("VBD"))
        .when(adjective, F.lit("JJ"))
        .when(ends("s", 3) & ~low.endswith("ss") & ~low.endswith("'s") & ~low.endswith("’s"), F.lit("NNS"))
        .otherwise(F.lit("NN"))
    )
    return tokens.withColumn("pos", F.coalesce(known, shape))
