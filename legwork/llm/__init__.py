"""Operators that turn a web crawl into training data for language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Each operator
selects only the columns it needs, so other columns never collide with its internal ones.

Task code is pickled by value, so the library does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
