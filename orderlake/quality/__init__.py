"""Data quality checks, the quality gate that fails a run, and the audits built on them."""
