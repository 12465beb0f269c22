"""Training data preparation: filtering, deduplication, scanning, archiving, mixing and sharding.

Operators take a DataFrame of documents with a long `doc_id` and a string `text`. Unless documented
otherwise, null text is treated as empty, each input row produces one output row even if its id is
null or duplicated, and empty input produces empty output. Texts are never truncated.
Additional columns may have any name: filters pass them through unchanged and reports drop them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
