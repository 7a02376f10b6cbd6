"""Structured Streaming versions of the cleaning and KPI jobs.

The raw feed is read as a file stream.  Cleaning is stateless, so the clean
stream appends to the month-partitioned store through Spark's exactly-once
file sink.

The monthly KPI, hourly-activity and session-step streams store per-batch
*partials* (counts, sums and minima), which merge exactly; a late, earlier
event can thus move a session's first step and undo a conversion counted
before.  Every micro-batch writes its output to its own ``batch_id`` folder,
replacing any earlier attempt of the same batch, so a restarted query (which
replays at most the unfinished batch) never counts anything twice.
"""
