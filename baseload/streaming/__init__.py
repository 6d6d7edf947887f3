"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Billing lines can arrive weeks late and must still be counted, so no watermark can safely close a
window. The jobs therefore keep state in partitioned tables rather than the state store. Each batch
is aggregated independently and merged into only the affected partitions, leaving the rest unread.
"""
