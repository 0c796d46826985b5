"""tickloom: market tick analytics on Spark.

Decodes exchange feed frames and topic records into ticks, cuts them into
open/high/low/close/volume bars in batch or as watermarked streams, builds
positional price series, and turns series into labelled training data by
injecting eight kinds of market anomaly.
"""

import sys


def _pickle_functions_by_value() -> None:
    """Ship this package's functions to Python workers by value.

    Grouped pandas functions are then usable on executors that do not have the
    package installed.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_functions_by_value()
