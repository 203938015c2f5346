"""Structured Streaming jobs over the live feeds.

Events can arrive days late and none may be dropped, so a watermark cannot bound the state store.
The jobs keep their state in tables instead: each micro-batch appends its partial results, a view
merges them on read, and periodic compaction merges them in storage.
"""
