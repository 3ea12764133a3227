"""Continuous forms of the jobs: Structured Streaming readers, stateful writers, sinks."""
