"""Structured Streaming jobs: page extraction and league statistics kept current as data arrives."""
