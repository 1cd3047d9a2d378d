"""End-to-end jobs over the project tables, each a function of (spark, table folder)."""
