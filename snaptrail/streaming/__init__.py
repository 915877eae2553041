"""Structured Streaming jobs.

The history accepts arbitrarily late data, so a watermark could never evict state. The jobs keep
their state in partitioned tables instead, and each micro-batch reads only the days it affects. All
writes are idempotent, so replaying a micro-batch after a restart gives exactly-once semantics.
"""
