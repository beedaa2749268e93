"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Late data is never dropped, so there are no watermarks. Each job processes the available files,
stops and returns its table; rerunning with the same `output_dir` resumes from the checkpoint.
With `follow`, the job keeps running instead.
"""
