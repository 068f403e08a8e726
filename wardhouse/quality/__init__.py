"""Data quality: source data profiling, declarative data tests, and integrity checks across rows and tables."""
