"""pitstar: a Spark-native temporal warehouse.

Repeated full snapshots of operational tables become append-only raw versions,
slowly changing history with point-in-time (PIT) keys, hook frames, interval
bridges and one unified, event-aware star schema, with customer lifetime value
and k-means segments on top.  Every step is a ``DataFrame -> DataFrame``
function driven by a small entity spec (:mod:`pitstar.spec`).
"""

__version__ = "0.1.0"
