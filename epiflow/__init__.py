"""epiflow: Spark jobs for outbreak monitoring and relief-supply tracking.

The package turns raw message topics (case records, supply movements, item
lines) and crawled dashboard pages into the tables a monitoring dashboard
reads: national totals, province snapshots, daily trends, imported-case
rankings, city drill-downs, running supply ledgers and word counts.

Every transformation is a ``DataFrame -> DataFrame`` function that works on
batch and streaming input alike; I/O stays at the edges (``sources`` and
``streaming.sinks``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]


def _ship_functions_by_value() -> None:
    """Send the package's task-side functions (pandas UDFs, folds) with the tasks.

    Executors then run them without the package being installed on their
    Python path; only pandas, NumPy and the standard library are needed there.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
