"""Structured Streaming jobs over the assistant log: first deliveries, caller sessions,
search answers and running demand counts. All run with a checkpoint and resume from it."""
