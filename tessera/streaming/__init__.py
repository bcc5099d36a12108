"""Continuous versions of the jobs on Spark Structured Streaming (see :mod:`tessera.streaming.jobs`)."""
