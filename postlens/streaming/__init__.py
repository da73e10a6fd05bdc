"""Structured Streaming jobs that incrementally update stored results.

Each job stores its checkpoint and output under one root directory. Restarting a job with the
same root resumes it without losing or duplicating data.
"""
