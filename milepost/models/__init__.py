"""Models trained with Spark MLlib on the raw accidents."""
