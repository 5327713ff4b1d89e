"""Typed table readers and the file sinks the daily jobs publish through."""
