"""firmlens: review analytics on Spark.

Loads employee-review exports, cleans and aligns them to one canonical schema,
stores them as Parquet, derives category weights from keyword mentions and
ranks firms by volume, mean rating and weighted rating.
"""

import sys

from pyspark import cloudpickle

# The few vectorised Python helpers (pandas UDFs, mapInPandas functions) are
# shipped to executors by value, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
