"""End-to-end jobs and reports, each a function of input DataFrames or paths."""
