"""Batch inference with pluggable models, each with a lightweight offline default."""
