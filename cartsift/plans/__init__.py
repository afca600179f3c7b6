"""Batch jobs that read input paths, apply operators, write output and report metrics."""
