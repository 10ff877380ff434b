"""Text corpus preprocessing for language model training.

Each operator takes a table with ``doc_id`` and ``text`` and returns every input row with result
columns added. All operators follow these rules:

* Null text is treated as empty, and invalid UTF-8 bytes are read as U+FFFD.
* Other columns pass through, including nulls. A column with the same name as a result is replaced.
* Duplicate rows produce duplicate results. Rows with the same ``doc_id`` count as one document.
* Rows with a null ``doc_id`` are excluded from cross-document comparisons but kept in the output.
* Empty input produces empty output. Texts of any length are processed without truncation.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
