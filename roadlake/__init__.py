"""roadlake: vehicle telemetry ingestion and journey analytics on Apache Spark.

Devices publish five JSON feeds (vehicle, gps, traffic, weather, emergency) as keyed
messages.  This package decodes those feeds into typed Parquet tables with Structured
Streaming, publishes wide reading tables as keyed messages, rebuilds journeys from
readings, and runs the reports a telemetry team needs on top of them.

Layout:
    functions/  Column-level building blocks (codecs, geometry, text rules).
    sources/    Feed registry, message logs (Kafka or envelope files), lake layout.
    operators/  DataFrame -> DataFrame operators, usable on tables and streams.
    streaming/  Long-running and bounded streaming jobs (ingest, stateful tracking).
    plans/      Ready-made jobs over a folder of tables, one function per report.
"""

__version__ = "0.1.0"
