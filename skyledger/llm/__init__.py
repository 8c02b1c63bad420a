"""LLM training data preparation, from web archives to mixed and tokenized corpora.

Nothing else in the library imports this package. Its code is pickled by value and shipped with
each task, so executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
