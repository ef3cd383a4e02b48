"""Sources: feed tables, the Kafka topic, and topic archives replayed as streams."""

from conveyor.sources.tables import dimension_loader, read_table

__all__ = ["dimension_loader", "read_table",
           ]
