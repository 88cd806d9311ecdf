"""End-to-end jobs over the named input tables; each takes (spark, folder) and returns a DataFrame."""
