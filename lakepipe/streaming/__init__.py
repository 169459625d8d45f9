"""Structured Streaming versions of the lake's jobs.

Sources are file streams over the raw tables; sinks are exactly-once file
sinks or idempotent ``foreachBatch`` writers keyed by batch id.  Every
query checkpoints under the session's shared checkpoint folder, so a
restart resumes without losing or repeating output.
"""
