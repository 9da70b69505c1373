"""Preparing text corpora for language-model training.

Operators take DataFrames with an id and a text column and work on whole texts;
a null text counts as an empty one. :mod:`feedwork.llm.jobs` applies each
operator to the landed corpus tables.
"""
