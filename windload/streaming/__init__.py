"""Structured Streaming jobs: reading ingest, hourly energy and forecast scoring.

Every query keeps its progress (and state, where it has any) in a checkpoint
folder, writes through an exactly-once file sink or an idempotent merge, and
can run continuously or on demand with trigger(availableNow=True).
"""
