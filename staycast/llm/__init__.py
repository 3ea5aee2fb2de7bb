"""Text corpus preprocessing for language model training.

The rest of the library does not depend on this package. Operators take a DataFrame and input
column names. Operators that add columns overwrite any with the same name, preserve all others, and
return empty output for empty input.
``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
