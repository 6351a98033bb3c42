"""Election count analytics on Spark.

Reads nested XML count files, candidate lists and postcode polygons, normalises them
into a Parquet star schema with one wide view at polling-station and candidate level,
and runs vote reports, a binomial model of vote share and what-if vote intervals.
"""

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Python UDFs and data sources of this package are shipped by value, so executors
    # run them without having the package installed.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
