"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator reads the ``doc_id`` and ``text`` columns and returns every input row with
result columns added. These overwrite input columns of the same name; all other columns pass through. Null text is
treated as empty, duplicate rows get identical results, and empty input produces empty output. Invalid UTF-8 is
compared as raw bytes, and decoded as U+FFFD where an operator needs characters.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
