"""Structured Streaming jobs. All accept late data and resume from checkpoints on restart."""
