"""Operators that prepare text, vectors and pages as training data.

Functions that run inside tasks travel with the task, so executors need
numpy, pyarrow and tokenizers but not this library."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
