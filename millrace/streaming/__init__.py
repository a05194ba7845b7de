"""Structured Streaming jobs that resume from checkpoints after a restart."""
