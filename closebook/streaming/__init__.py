"""Structured Streaming jobs. Corrections can arrive arbitrarily late, so no job sets a watermark."""
