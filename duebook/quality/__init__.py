"""Data quality reports: rejected rows, integrity checks and feed profiling."""
