"""Training corpus preparation: archiving, scanning, scoring, deduplication, decontamination and packing.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and share these conventions:

* Null text is treated as empty. Text is never truncated, regardless of length.
* Rows with a null ID are dropped because the output cannot reference them.
* Columns that an operator does not use are ignored, so they cannot collide with its output columns.
* Empty input produces an empty result with the usual schema.

Each operator documents how it handles empty text, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
