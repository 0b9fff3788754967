"""Streaming jobs that keep tables up to date as files, rows, requests and reviews arrive.

Late data is always accepted, which rules out watermarks. Spark's state store holds only transient state: requests
and scores waiting to be matched. All other state is persisted in the jobs' tables. Each micro-batch is committed
to those tables exactly once, so replays are idempotent.
"""
