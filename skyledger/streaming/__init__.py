"""Structured Streaming jobs. None uses a watermark, because revisions can be arbitrarily late."""
