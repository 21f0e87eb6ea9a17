"""Prepare a text corpus for language-model training: extract, filter, deduplicate, pack.

Operators take documents with `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as empty, and text is never truncated, regardless of length;
- `doc_id` may be null or duplicated, and every input row gets its own result;
- other columns pass through, except that an output column replaces one of the same name;
- empty input produces an empty result with the normal output schema.

No other part of the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
