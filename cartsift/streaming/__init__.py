"""Structured Streaming jobs that read from file sources.

Every job resumes from its checkpoint with exactly-once semantics. No job sets a watermark, because
rows can arrive months late and must still be processed.
"""
