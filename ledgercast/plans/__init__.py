"""Batch jobs that connect operators to sources and sinks, and are safe to interrupt and rerun."""
