"""Structured Streaming counterparts of the batch operators.

Spark may reprocess a micro-batch after a failure. All writers in this package are idempotent, so
the output does not depend on restarts or micro-batch boundaries.
"""
