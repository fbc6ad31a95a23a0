"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and
any further columns) or web pages. ``queries`` applies them to whole tables.
"""

import sys

from pyspark import cloudpickle

# Executors get the functions with the job and needn't have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
