"""Structured Streaming jobs that keep the lake, the fact and the fetch
monitor current as fetches land."""
