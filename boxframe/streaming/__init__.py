"""Structured Streaming jobs. Each job stores its tables and checkpoint under a single output directory.

A job's `start` method accepts streaming DataFrames from any source. Without `every`, the job processes all available
data and stops; with a trigger interval such as "30 seconds", it keeps running. Restarting with the same directory
resumes from the checkpoint without losing or duplicating rows.
"""
