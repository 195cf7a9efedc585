"""rivulet: stream and table analytics on Spark.

Frequent-item (Misra-Gries) summaries that can be built in parallel, merged,
ranked, keyed and windowed; running counts, sums, maxima and histograms with
in-stream probes; delimiter-based segmentation; tumbling-window aggregates;
and word counting, tag filtering and CSV validation over text, CSV and
message-queue input.

Every operator is a ``DataFrame -> DataFrame`` function built on Spark SQL
expressions, with vectorised pandas code only where a per-key ordered state
machine is required. Jobs over named tables live in :mod:`rivulet.plans`.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark ships them to
    Python workers, so executors need no installed copy of it."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
