"""glint: multi-modal embedding and vector search as Spark jobs.

Images, captions, vectors, change feeds and search logs are read as
DataFrames; embedding, validation, exact and cell-probing search, neighbour
graphs and index maintenance all run on the executors.
"""

import sys

from pyspark import cloudpickle

# Arrow UDFs defined in this package are shipped by value, so executors do not
# need the package installed or on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"
