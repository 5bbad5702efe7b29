"""Spark jobs that prepare, score, evaluate and monitor object-detection data."""

from boxframe.session import build_session, prepare

__all__ = ["build_session", "prepare"]
