"""Continuous forms of the jobs (Structured Streaming).

Every job takes its input stream and its output locations as arguments and
keeps its progress under a checkpoint folder, so it can be stopped and
restarted without losing or repeating rows. Sinks are idempotent on the
micro-batch id.
"""
