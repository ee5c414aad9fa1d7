"""Batch jobs that take their inputs and output tables as arguments and are safe to rerun."""
