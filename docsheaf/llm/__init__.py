"""Text corpus preparation for language-model training: filter, deduplicate, tokenize and pack.

Documents are DataFrames with an integer ``doc_id`` and a ``text``; vectors have an integer
``vec_id`` and an ``embedding``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
