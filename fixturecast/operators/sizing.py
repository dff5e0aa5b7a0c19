"""Join strategy for dimension tables.

Joins to lookups and derived name maps carry no broadcast hints. Spark broadcasts
a side statically when its scanned size is under
``spark.sql.autoBroadcastJoinThreshold``; otherwise adaptive execution measures
the side's shuffle output at run time and turns the join into a broadcast hash
join only when that measured size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``. A side that turns out large
keeps the sort-merge join. The size check therefore always happens, on the real
data, and costs no extra job.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Largest measured side, in bytes, that adaptive execution may broadcast.
ADAPTIVE_BROADCAST_BYTES = 64 * 1024 * 1024


def join_settings(spark: SparkSession) -> None:
    """Set the runtime broadcast threshold of adaptive execution where the session leaves it unset."""
    if spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) in (None, ""):
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", str(ADAPTIVE_BROADCAST_BYTES))
