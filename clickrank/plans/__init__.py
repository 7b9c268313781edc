"""Ready-to-run jobs: each takes a Spark session and the folder holding the
tables (plus report parameters) and returns a lazy DataFrame."""
