"""Preparation of text corpora for training language models: quality rules and
scores, exact and near duplicates, mixing, sharding, web archives, secrets and
tokenising. Nothing else in the library depends on this subpackage."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job: executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
