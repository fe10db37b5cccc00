"""Preparation of text corpora for training language models.

Every operator works on a table of documents (``doc_id``, ``text`` and any
other columns) and scales with it: Spark partitions and shuffles the work, and
Python, where used, sees one Arrow batch of texts at a time.

A word is a run of characters other than ASCII white space, which is what
``bytes.split()`` yields on UTF-8.
"""

import sys

from pyspark import cloudpickle

# Functions go to the executors by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
