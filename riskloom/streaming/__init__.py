"""Structured Streaming jobs that keep features, scores and monitors up to date.

Each job processes all available files and stops. Rerun it with the same workspace to resume
from its checkpoint, whether the previous run finished or was interrupted.
"""
