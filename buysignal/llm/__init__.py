"""Text corpus preparation for language-model training: filtering, deduplication, mixing, sharding and embeddings.

Conventions shared by all operators:

- An operator reads only the specified columns, and its output columns overwrite input columns of the
  same name. Other columns may have any name and any value.
- Null text is treated as empty, and text is never truncated.
- Empty input produces an empty DataFrame with the usual output schema.
- Intermediate tables are written to the shared ``spark.checkpoint.dir``, so losing an executor loses only its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle the array code by value with each task, so executors need NumPy and Arrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
