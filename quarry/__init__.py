"""quarry: raw tables and text to profiled data and evaluated models, on Spark.

The package is a set of plain functions that take and return DataFrames:

* ``quarry.sources``   -- table loaders, text/CSV/LIBSVM readers, inline tables, sinks.
* ``quarry.functions`` -- column expressions: lenient casts, text cleaning, hash buckets.
* ``quarry.operators`` -- reusable relational, profiling, sampling, feature, model and
  metric operators.
* ``quarry.plans``     -- the named jobs for each dataset (petitions, churn, housing,
  headlines, points, documents); each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``quarry.streaming`` -- Structured Streaming versions of the running counts.
"""

__version__ = "0.1.0"


def _ship_worker_code_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to Python workers.

    Vectorised UDFs and ``mapInPandas`` steps defined here then run on executors where the
    package is not installed, as long as numpy, pandas and pyarrow are.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_worker_code_by_value()
