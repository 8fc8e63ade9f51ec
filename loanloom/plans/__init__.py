"""Batch jobs that chain operators, write the results and validate the output."""
