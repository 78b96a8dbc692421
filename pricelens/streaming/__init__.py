"""Structured Streaming jobs that incrementally update stored tables as new input arrives.

Each job processes all available input and returns its output table. When restarted with the same ``output_dir``,
it resumes where it stopped. If ``every`` sets a trigger interval, such as ``"1 minute"``, it keeps running instead.
None of the jobs uses a watermark, because late rows must never be dropped.
"""
