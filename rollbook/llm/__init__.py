"""Operators that turn a raw text corpus into training data for language models.

They read the columns ``doc_id`` (an integer) and ``text`` unless documented otherwise. The jobs in
`rollbook.llm.jobs` apply each of them to a directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
