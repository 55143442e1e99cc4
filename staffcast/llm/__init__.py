"""Text corpus preparation for language model training.

Each operator has its own module and works on DataFrames. `queries` applies them to a directory of
corpus tables. Nothing else in staffcast depends on this package.
"""

from pyspark import cloudpickle

import staffcast

# Pickle task functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(staffcast)
