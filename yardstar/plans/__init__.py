"""The warehouse jobs, each a function of (spark, source folder)."""
