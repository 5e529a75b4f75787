"""Streaming jobs that update warehouse tables as files arrive.

Late data is always accepted, so no stream has a watermark. The flip and night-history streams keep
each room's observation bitmaps in Spark's state store; the others merge into warehouse tables. Each
micro-batch is atomic and idempotent, so a stream can stop at any point and resume without losing or
duplicating rows.
"""
