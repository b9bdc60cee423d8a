"""Structured Streaming jobs that incrementally update tables as files and raw rows arrive.

Rows may arrive out of order. No job sets a watermark, so late data is never dropped. Every
micro-batch write is idempotent, so restarting from the stream's checkpoint neither loses nor
duplicates data.
"""
