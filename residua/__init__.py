"""Spark jobs that compare observed data with known state and act on the differences.

Three workloads share this pattern: recommending cache models from a request log, assigning
accounts to rules, and detecting new links on polled pages.
"""

from residua.policy import CachePolicy
from residua.session import build_session

__all__ = ["CachePolicy", "build_session"]
