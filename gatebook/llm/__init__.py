"""Operators that prepare text, embeddings and conversations for training language models.

Text operators take a DataFrame with a long ``doc_id`` and a string ``text``. Unless documented
otherwise, they return one row per input row (including duplicates), pass other columns through,
and overwrite any input column with the same name as an output column. Empty input produces an
empty result with the usual schema, and text is processed in full regardless of length.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
