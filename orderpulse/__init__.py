"""orderpulse: an order-event pipeline that monitors itself, built on Apache Spark.

Layers:
  * ``sources``   - landing JSON (schema inference, rescue parsing, JSON sink) and table access
  * ``functions`` - column rules: category normalisation, customer masking, quality score
  * ``operators`` - cleansing, deduplication, summaries, telemetry, reports, top-k
  * ``detector``  - distributed isolation forest with cause attribution
  * ``streaming`` - checkpointed streams for ingest, upsert and running summaries
  * ``plans``     - full and incremental refresh, and the named jobs over a table folder
"""

__version__ = "0.1.0"
