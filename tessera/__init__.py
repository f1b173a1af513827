"""tessera: batch and streaming data-engineering jobs expressed as Spark DataFrame plans.

The library ingests files and bus messages, parses and validates them, sets bad rows
aside, deduplicates and enriches tables, computes sales, customer and staff analytics,
aggregates event-time windows, prepares features, trains and scores MLlib models and
searches vectors.  Every job is a plain function over DataFrames; the query catalogue in
``tessera.plans`` wires them to a folder of Parquet tables.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship this package's functions inside Python tasks by value, so executors run
    them even where the package is not installed."""
    import sys
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_pickle_by_value()
