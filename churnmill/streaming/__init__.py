"""Structured Streaming jobs that incrementally update tables as extracts, records and logs arrive.

None of them sets a watermark, so late data is never dropped.
"""
