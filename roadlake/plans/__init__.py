"""Ready-made jobs over a folder of tables.

Every job is a function ``(spark, root) -> DataFrame`` where ``root`` is the folder
holding the tables (``feed_messages``, ``ticks``, ``trips``, ``devices``, ``cameras``)
as ``<name>.parquet``.  Jobs that write (ingests, publishers, rewrites) write under a
fresh folder of the session's checkpoint root and return what they wrote, read back.
"""
