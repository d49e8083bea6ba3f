"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames and runs on the whole table it is
given.  ``jobs`` applies them to the stored tables of a folder.  Functions that
run inside Python workers travel with the job, so executors need only the
libraries they call, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
