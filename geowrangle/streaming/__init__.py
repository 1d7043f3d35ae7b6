"""Structured Streaming jobs over the edit feed and the XML extract.

Each job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` with idempotent per-batch writes, so a restart resumes
without loss or double counting.
"""
