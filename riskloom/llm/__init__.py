"""Operators that turn a raw text corpus into training data for a language model.

Each operator is a function over DataFrames. It reads only the columns listed in its docstring, so
additional columns may have any name. ``riskloom.llm.queries`` applies each operator to a folder of
tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
