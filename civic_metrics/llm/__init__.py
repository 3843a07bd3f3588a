"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Documents are rows with an integer `doc_id` and a `text`. Row-wise operators return a result for every row. Operators
that compare documents need a unique key: they drop rows with a null id and deduplicate the rest by id (see
`frames.deduplicate_by_key`).
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
