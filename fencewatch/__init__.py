"""fencewatch: geofenced incident alerting on Spark.

Landed feed responses are validated, typed and merged by key into a current
incident state; the state is joined to GeoJSON neighbourhood boundaries with a
strict point-in-polygon join, and incidents inside a zone that were never
announced become an outbox of messages tracked by a sent ledger.  Everything
is expressed with DataFrame operations so that it runs unchanged from a laptop
to a large cluster.
"""

__all__ = ["schemas"]
