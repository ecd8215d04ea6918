"""calora: keyed sensor-stream analytics as Spark DataFrame jobs.

The package turns a feed of temperature readings (and the raw topic records and
text files around it) into routed, windowed, stateful and changelog results.
Every operator is a function from DataFrame to DataFrame; key, time, value and
order columns are arguments, so the same code serves tables and streams.

Layout:
    sources    readers with declared schemas, stream replays of stored tables
    functions  column expressions (tokenising, hashing, number formatting, parsing, time)
    operators  routing, rolling aggregates, windows, lateness, keyed state, changelogs, top-k
    sinks      file, relational, key-value and search-index writers
    streaming  Structured Streaming forms of the operators, checkpointed
    plans      the named jobs, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Serialise this package's functions by value into Python tasks, so user
    functions defined here run on executors that do not have the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
