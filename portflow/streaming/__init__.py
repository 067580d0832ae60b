"""Structured Streaming jobs that keep reporting tables current from delivery folders."""
