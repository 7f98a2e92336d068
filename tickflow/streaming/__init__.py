"""Structured Streaming jobs.

Every ``start_*`` function takes its sources, its sinks, a checkpoint location and a trigger, and
returns the running queries. The ``AVAILABLE_NOW`` trigger processes all available data and then
stops. Restarting a job with the same checkpoint resumes it.
"""
