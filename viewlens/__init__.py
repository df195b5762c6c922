"""viewlens: audience analytics for a live-streaming site, built on Spark.

A poller lands one snapshot of every live stream every 15 minutes. viewlens
turns those snapshots into validated bronze, silver and gold tables (batch or
Structured Streaming), computes hours watched, peak audiences and ranked game
and streamer leaderboards over trailing windows, and answers the dashboard's
requests from the stored views.

Subpackages:

* ``functions``  column expressions (hours watched, timestamp parsing, labels)
* ``sources``    declared schemas, table readers, page parsing, landing files
* ``operators``  DataFrame transforms: layers, rankings, metrics, analytics
* ``plans``      whole jobs that read a folder of tables and return a result
* ``streaming``  incremental refresh of the stored tables and live aggregates
"""

import sys

from pyspark import cloudpickle

from viewlens.session import configure, shared_dir

# The few task-side Python functions (Arrow-batched pandas steps) are shipped with
# each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["configure", "shared_dir"]
