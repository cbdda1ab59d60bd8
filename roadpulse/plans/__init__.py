"""Batch jobs that transform input DataFrames and write the results to a warehouse."""
