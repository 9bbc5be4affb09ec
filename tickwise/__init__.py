"""tickwise: moving-average signals and corporate-event analytics on Spark.

Every job is a plain DataFrame-to-DataFrame function over tables that hold any
number of instruments.  The subpackages are:

* ``sources``   - fixed schemas, table readers and table writers (sinks)
* ``functions`` - column expressions shared by the jobs (time parsing, labels)
* ``operators`` - the building blocks: bar reduction, ordered per-ticker
  windows, signals, statements, events, news and watchlists
* ``plans``     - end-to-end jobs that read a table folder and return a result
* ``streaming`` - Structured Streaming versions of the live jobs
"""

from tickwise.config import SignalConfig

__all__ = ["SignalConfig"]
