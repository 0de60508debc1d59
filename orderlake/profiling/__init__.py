"""Exact and approximate data profiling for exploring a table before it is modelled."""
