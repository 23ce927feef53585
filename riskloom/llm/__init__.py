"""Operators that turn a raw text corpus into training data for language models.

Input documents have `doc_id` and `text` columns. Unless a docstring says otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, including duplicates and rows with a null id;
- an empty input produces an empty result with the usual schema;
- extra input columns may have any name; on a name collision, the output column takes precedence.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
