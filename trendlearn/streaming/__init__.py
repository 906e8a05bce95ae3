"""Incremental jobs that update their results per micro-batch or per month."""
