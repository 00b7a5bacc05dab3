"""Preparing text corpora for language-model training.

Every operator is a function over DataFrames with its own column names as
arguments; the ``run_*`` functions apply one operator to the ``documents``
table of a data folder.  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
