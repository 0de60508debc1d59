"""Run history: record the metrics of each run and monitor them over time."""
