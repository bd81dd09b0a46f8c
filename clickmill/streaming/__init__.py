"""Structured Streaming jobs over broker topics, monitored directories and append-only tables.

Every job takes a source, a target directory, a checkpoint directory and a trigger interval, and
returns the running query. No job uses a watermark, so late data is never dropped and results do not
depend on read order, micro-batch boundaries or restarts.
"""
