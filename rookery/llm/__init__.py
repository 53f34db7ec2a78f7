"""Operators that turn a crawl into training data: archive, filter, deduplicate, tokenize, pack and shard.

Unless documented otherwise, each operator reads the columns ``doc_id`` (an integer) and ``text``, and handles
edge cases as follows:

* Null text is treated as an empty string, and text is never truncated.
* Rows with a null id are dropped. Rows that share an id count as one document; see ``frames.deduplicate_by_id``.
* Ties are broken by the smallest id, so results are independent of row order and partitioning.
* Empty input produces an empty result with the usual schema.
* Extra columns may have any name, but are overwritten if it collides with an output column.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
