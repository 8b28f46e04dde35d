"""Find vector triples whose element-wise sum has low or high variance, using Apache Spark.

This module exports the API for building custom searches. See :mod:`vecgroups.plans` for complete jobs.
"""

import sys

from pyspark import cloudpickle

from vecgroups.functions.countmin import CountMin
from vecgroups.operators.counting import count_by_search
from vecgroups.operators.search import HIGH, LOW, Search, find_triples
from vecgroups.operators.tiling import Tiling
from vecgroups.operators.vectors import whole
from vecgroups.plans.inputs import read_vectors

__all__ = [
    "HIGH",
    "LOW",
    "CountMin",
    "Search",
    "Tiling",
    "count_by_search",
    "find_triples",
    "read_vectors",
    "whole",
]
__version__ = "0.1.0"

# Pickle task functions by value so executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
