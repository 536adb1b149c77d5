"""Operators that prepare a text corpus for training language models.

Every operator takes and returns DataFrames. Documents require ``doc_id`` (bigint) and ``text``.
Unless documented otherwise, null text is treated as empty, invalid UTF-8 bytes are treated as
U+FFFD, all other input columns are ignored regardless of name, and empty input produces an
empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
