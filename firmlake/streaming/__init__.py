"""Structured Streaming jobs that keep the lake layers up to date between monthly runs."""
