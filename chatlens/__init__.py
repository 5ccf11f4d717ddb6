"""chatlens: live-stream chat analytics on Apache Spark.

The library turns captured chat traffic and channel-directory polls into
per-channel sliding-window statistics, four channel leaderboards and a
queryable per-channel history.  Everything is expressed as DataFrame
transformations so that the same operators serve batch jobs over Parquet
tables and Structured Streaming jobs over a topic or a folder.

Sub-packages:

* ``functions`` - column expressions (word counts, scores, date keys).
* ``sources``   - explicit schemas, table readers and the history / versioned
  table stores.
* ``operators`` - DataFrame -> DataFrame building blocks (decoding, windows,
  roster versioning, as-of enrichment, boards, history queries).
* ``plans``     - whole jobs and named queries that read a folder of tables.
* ``streaming`` - Structured Streaming versions of the jobs.
"""

from chatlens import settings

__all__ = ["settings"]
