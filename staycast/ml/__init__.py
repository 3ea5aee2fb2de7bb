"""Feature encoding and binary classifiers.

Training uses MLlib for small tables, and passes over compact row blocks for large ones.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
