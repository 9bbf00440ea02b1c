"""Structured Streaming jobs over the change feed.

A change may arrive months late or be redelivered at any time, and must still be counted exactly
once. No job uses a watermark, which would drop such records.
"""
