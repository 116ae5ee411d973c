"""Structured Streaming jobs: the same operators over topic streams, with
state kept in tables by hour and batch-keyed sinks making replays harmless."""
