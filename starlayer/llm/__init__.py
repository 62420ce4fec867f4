"""Operators that prepare text for training language models: near-duplicate removal, filtering,
benchmark decontamination, exact vector search, mixing and token files.

Python code of these operators travels to the executors with each job, so the package need not be
installed there."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
