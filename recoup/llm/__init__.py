"""Prepare a text corpus for training language models: filter, deduplicate, score, mix, encode.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Unless an operator states otherwise:

- null text is treated as empty, and text is never truncated;
- a word is a run of characters other than ASCII whitespace;
- each input row yields one output row, so duplicates are kept and empty input yields empty output;
- other columns pass through, but an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
