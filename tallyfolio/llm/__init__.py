"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and packing.

Documents have an integer ``doc_id``, a ``text`` and, where relevant, a ``source``. Inputs may be empty or contain
nulls, duplicate ids and duplicate rows; each operator documents how it handles these cases. Extra columns may have
any name and are either ignored or passed through. An output column overwrites any input column with the same name.

Words are delimited by spaces and the ASCII control characters from tab through carriage return.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
