"""Structured Streaming jobs that incrementally update stored results.

Each job stores its checkpoint and tables under one output directory, and resumes when restarted
with that directory. No job uses a watermark, so late rows are never dropped.

With a trigger `interval` such as ``"1 minute"``, a job runs until it is stopped. Without one, it
processes all available data and terminates.
"""
