"""Structured Streaming jobs that incrementally update tables as feed files arrive.

Data can be months late and a sale's versions can arrive out of order, so no job uses a
watermark or drops late rows.
"""
