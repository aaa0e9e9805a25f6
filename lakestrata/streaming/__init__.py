"""Structured Streaming jobs over landing folders that receive one file per delivery."""
