"""Operators that prepare a text corpus for training language models.

Operators take DataFrames with an id and a text column, read no other column unless documented, and treat null text as
empty. Reports return one row per input row, including duplicates; filters return the input columns unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
