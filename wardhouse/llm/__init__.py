"""Text corpus preprocessing for language model training.

The operators take `docs`, a DataFrame with an integer `doc_id` and a string `text`. Their Python
helpers are pickled by value and shipped with the tasks, so executors need the helpers'
dependencies installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
