"""Text corpus preparation for language model training: filtering, deduplication, counting, packing and sharding.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented otherwise, null
text is treated as empty, invalid UTF-8 bytes are treated as U+FFFD, other columns pass through, result columns
overwrite input columns of the same name, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and models by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
