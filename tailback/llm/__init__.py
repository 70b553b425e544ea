"""Prepare text corpora for training language models: filter, deduplicate, decontaminate, score and pack.

The operators take DataFrames. Those that process ``documents`` require the columns ``doc_id`` and ``text``.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
