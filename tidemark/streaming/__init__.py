"""Streaming jobs: files landing in a folder, raw rows and run outputs as streams."""
