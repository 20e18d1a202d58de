"""End-to-end jobs: each reads the source tables under a data folder and returns a DataFrame."""
