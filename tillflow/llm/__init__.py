"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents: finding exact and near
copies, repeated passages and benchmark leaks, scoring, counting, mixing and
writing tokens, and extracting text from web pages. ``jobs`` applies each of
them to the tables of one folder.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions travel to the executors with their code, which need not have this package installed.
register_pickle_by_value(sys.modules[__name__])
