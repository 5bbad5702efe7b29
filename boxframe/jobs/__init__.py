"""Batch entry points. Each takes paths, writes its outputs and returns its main result."""
