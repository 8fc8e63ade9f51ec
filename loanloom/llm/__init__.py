"""Text preprocessing for language-model training: filtering, deduplication, scoring and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Those that need intermediate
tables write them to the shared checkpoint folder; call them inside
``loanloom.sources.scratch.staging_scope`` to clean up these tables once the result is written.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
