"""Structured Streaming jobs that incrementally update tables from feed messages.

These jobs do not use watermarks because corrections can arrive arbitrarily late and must still be applied.
"""
