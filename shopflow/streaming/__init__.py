"""Structured Streaming forms of the real-time jobs.

Every job here is written as a transformation of a DataFrame, so the same
code runs on a bounded (batch) DataFrame and on a streaming one; the
`run_*` functions wire a transformation between a topic source and a sink
with a checkpoint, so a restarted query neither loses nor repeats rows.
"""
