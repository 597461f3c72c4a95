"""Corpus preparation for language model training: filtering, deduplication, tokenization and sharding.

All operators take a DataFrame with ``doc_id`` and ``text`` and handle edge cases consistently:

* Null text is treated as an empty string, and text is never truncated.
* A null ``doc_id`` is a valid id and sorts last.
* Ids need not be unique. Per-document results have one row per input row, including duplicates.
* Other columns are ignored regardless of their names. Reports omit them; functions that
  filter documents pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
