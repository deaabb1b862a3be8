"""Streaming and incremental forms of the load and count jobs.

Each job reads its source folder as a file stream (files that land there
are picked up once, tracked by the stream's checkpoint), adds what each
micro-batch brings to its tables, where a repeated batch changes nothing, and
can be stopped and restarted without losing or repeating input.  Run with
``trigger(availableNow=True)`` they process everything present and stop.
"""
