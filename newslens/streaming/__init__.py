"""Structured Streaming jobs: scoring the topic, ingesting the feed, live reports.

Every sink here is replay-safe: output is keyed by micro-batch id and a
replayed batch overwrites exactly its own earlier output, so with the
query checkpoint each input row lands once even across failures and restarts.
"""
