"""Batch jobs that compose operators and write their results to a workspace.

Every job takes a ``request``: an idempotency key, such as a scheduler's run id. Writes are
committed under that key, so rerunning an interrupted job with the same request completes the
remaining writes without duplicating any.
"""
