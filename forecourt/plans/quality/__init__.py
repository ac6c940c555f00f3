"""Data quality jobs: cleaning, profiling and auditing."""
