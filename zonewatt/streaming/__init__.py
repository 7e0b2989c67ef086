"""Structured Streaming jobs that update tables incrementally as rows arrive.

Load records can arrive weeks late and must still be included, so no watermark may finalize an hour.
To avoid unbounded state store growth, the jobs keep history in monthly tables, and each micro-batch
reads only the days or months it affects. Batch processing is idempotent.
"""
