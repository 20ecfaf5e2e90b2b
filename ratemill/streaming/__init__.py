"""Restartable Structured Streaming jobs.

No job sets a watermark: rate corrections arrive weeks late, and none may be dropped. A job's output depends only
on its input rows, never on arrival order, batch boundaries or restarts. If dropping very late job events is
acceptable, set a watermark on their ``published_at`` column to bound the state size.
"""
