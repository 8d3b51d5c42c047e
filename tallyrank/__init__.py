"""tallyrank: ranked game lists from wager activity, built as Spark DataFrame jobs.

The package turns raw wagers and hourly activity facts into user-game scores,
item similarities, personal and item-to-item top-k lists, offline evaluation
figures and data audits. Every operator takes and returns DataFrames, so the
whole pipeline stays one lazy Catalyst plan until a sink or action runs it.

Layout:
    functions/  column-level helpers (keys, time, hashing, ordering, scaling)
    sources/    declared table schemas, readers, snapshot selection and sinks
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs over a folder of tables
    streaming/  the incremental hourly roll-up
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's task functions by value.

    Arrow-batch tasks (``mapInArrow``) then run on executors that do not have
    the package installed, without shipping files with the job.
    """
    import sys
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
