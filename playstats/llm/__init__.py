"""Preparing text for language-model training: cleaning, de-duplication, mixing and encoding.

Each module holds one operator with its own general interface, and one
function of ``(spark, tables_dir)`` that applies it to a whole table. Nothing
else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
