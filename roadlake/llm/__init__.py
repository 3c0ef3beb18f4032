"""Operators that prepare training data for language models from tables of documents,
conversations and embedding vectors.

Functions of this package run on executors too.  They are shipped with the job, so
executors need the libraries they use, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
