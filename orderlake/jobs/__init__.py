"""Batch jobs that build, validate and store the data layers."""
