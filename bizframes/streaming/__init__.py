"""Structured Streaming jobs: claim exports, daily sales lines and report files as they land."""
