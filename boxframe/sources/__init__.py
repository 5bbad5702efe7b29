"""Batch and streaming readers for Parquet tables and folders of individual files."""
