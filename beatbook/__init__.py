"""Spark jobs that ingest, validate and analyse a city's crime reports.

``functions`` contains column expressions, ``operators`` domain-agnostic DataFrame transformations,
``sources`` readers and writers, ``plans`` the batch jobs and ``streaming`` the jobs that consume
incoming files and the change feed.
"""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run inside tasks by value, so executors need numpy, pandas
# and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
