"""Structured Streaming versions of the jobs, over readings and attempts as they arrive.

Each ``start_*`` function takes a streaming DataFrame, an output folder and a
checkpoint folder, and returns the running ``StreamingQuery``. Restarting
with the same checkpoint resumes where the query stopped; every sink is
written so that replaying a micro-batch after a failure neither loses nor
repeats rows. No row is dropped for arriving late: there are no watermarks,
and state is kept per group only where the group domain is bounded (calendar
years and months).
"""
