"""conveyor: stream ingest, cleaning and enrichment of warehouse barcode-creation events on Spark.

Messages arrive as an envelope (key, value bytes, topic, partition, offset, timestamp, timestampType).
Every step -- decoding JSON payloads, normalising times and defaults, collapsing a versioned dimension,
looking up at most one match per message, appending in checkpointed micro-batches -- is a DataFrame
operation, so the same transforms run over a whole table (a backfill) and over each micro-batch of a stream.
"""

__version__ = "0.1.0"
