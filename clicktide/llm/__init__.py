"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its code is pickled by value with each task, so executors need
the third-party packages of the ``llm`` extra but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
