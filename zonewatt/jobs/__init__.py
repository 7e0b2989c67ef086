"""Batch jobs that validate their input, write to the given output paths and report results."""
