"""Structured Streaming jobs that read from a landing folder and can be stopped and resumed at any point."""
