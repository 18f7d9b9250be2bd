"""LLM training data preparation: text extraction, filtering, deduplication and mixing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship code with each task: executors need numpy and Arrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
