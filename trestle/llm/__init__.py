"""Preparation of training text: cleaning, de-duplication, tokenizing and chat formatting.

Each module holds one operator that works on DataFrames; ``queries`` runs them
over a folder of raw tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so the executors do
# not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
