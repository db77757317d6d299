"""Operators that turn a corpus of documents into training data for language models.

Each module here is one operator. `methods` holds the algorithms that their tasks run, `support`
what they share, and `jobs` applies them to a folder of tables. Nothing else in Pumpcast imports
this package.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's code with the job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
