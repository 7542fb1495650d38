"""streamtally: keyed counting over text streams and tables on Apache Spark.

Lines arrive from socket feeds, Kafka topics or files landed in a watched
folder.  They are cut into tokens with Java ``String.split`` rules and counted
per processing-time batch, as running totals that never expire, as a
changed-key feed, over sliding windows, or folded by a user function.

Every counting operator has a table form (one Spark plan computes every tick
of a stored history at once) and a stream form (Structured Streaming with a
checkpoint).  Both agree row for row.
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
