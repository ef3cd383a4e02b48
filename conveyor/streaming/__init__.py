"""Micro-batch execution: staging, counting, empty-batch skipping, checkpointed runs and idempotent sinks."""

from conveyor.streaming.runner import (checkpoint_location, counted_batches, run_batches, stage_batch, work_folder)
from conveyor.streaming.sinks import BatchFileSink, append_by_position, jdbc_append

__all__ = ["BatchFileSink", "append_by_position", "checkpoint_location", "counted_batches", "jdbc_append",
           "run_batches", "stage_batch", "work_folder"]
