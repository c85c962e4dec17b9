"""Text preprocessing for LLM training: formatting, filtering, deduplication and mixing.

Nothing else in the library depends on this package. Document operators take a DataFrame with
an integer `doc_id` column and a string `text` column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
