"""Operators that prepare large text corpora for language-model training.

Every operator takes and returns DataFrames.  ``jobs`` applies each of them to
the corpus tables with production parameters.
"""
