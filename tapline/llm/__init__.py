"""Preparing text corpora and embeddings for training language models.

Each module is one operator on DataFrames; :mod:`tapline.llm.queries` runs
them over a store folder with production parameters.  Texts are only ever
read in Arrow batches inside tasks, in slices of bounded size.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so Python
# workers need not have it on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
