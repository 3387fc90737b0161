"""Structured Streaming jobs.

Each job checkpoints its progress in the given folder and resumes from there. Functions that take
`(spark, data_dir)` replay a stored table through a job and return the final result.
"""
