"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames.
:mod:`adrank.llm.jobs` applies them to a data folder. Nothing else in the
library depends on this subpackage.
"""
