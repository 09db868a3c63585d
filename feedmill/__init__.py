"""Feedmill: schema-driven ingestion and format conversion on PySpark.

Ingests raw CSV and JSON-lines feeds and produces typed Avro and Parquet datasets, quarantine tables
and notifications. See the README for the jobs and how to run them.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task functions by value so executors can run them without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
