"""Structured Streaming jobs that update tables incrementally.

Every ``start_*`` function returns a running query. Without an ``interval``, the query processes all
available input and stops. Restarting it with the same target directory resumes from its checkpoint.
"""
