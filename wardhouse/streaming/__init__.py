"""Structured Streaming jobs.

Each `start_` function returns a running query. With an `interval` such as "1 minute" it runs until
stopped; without one, it stops after processing all available data. Both modes resume from the last
checkpoint. Watermarks are not used because rows can arrive months late and must not be dropped.
"""
