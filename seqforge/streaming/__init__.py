"""Structured Streaming jobs.

No job uses a watermark: out-of-order, duplicate and arbitrarily late rows give the same final
result. Every job resumes from its checkpoint without data loss or duplication.
"""
