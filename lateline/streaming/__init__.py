"""Structured Streaming jobs. Each is checkpointed, so a restart resumes where it stopped."""
