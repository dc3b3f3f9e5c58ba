"""Jobs over a folder of tables: each reads what it needs, runs on Spark and returns a DataFrame."""
