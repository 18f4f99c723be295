"""Structured Streaming jobs that incrementally update tables as source files arrive.

Rows may be late, duplicated or out of order. No job uses a watermark, since a dropped row would
mean a lost claim or a missed alert. Each job stores its checkpoint alongside its tables and
resumes from it when restarted on the same warehouse.
"""
