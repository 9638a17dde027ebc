"""Operators that prepare text for training language models.

Each module implements one DataFrame transformation. :mod:`formline.llm.queries` applies them to
the tables in a data directory. Documents are rows with ``doc_id`` and ``text`` columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
