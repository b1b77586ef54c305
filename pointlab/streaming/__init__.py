"""Structured Streaming jobs. Each resumes from its job folder on restart, with exactly-once semantics."""
