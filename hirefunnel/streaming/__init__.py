"""Structured Streaming jobs that keep tables up to date.

None of these streams uses a watermark: files and edits can arrive months late and must still be processed. Every job
resumes from its checkpoint, and its final table is independent of arrival order and micro-batch boundaries.
"""
