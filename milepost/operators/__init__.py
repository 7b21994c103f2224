"""General-purpose DataFrame operators that Spark lacks. None shuffles all of a key's rows into a single task."""
