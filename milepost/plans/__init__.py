"""Jobs that ingest raw data into the data lake and build the star schema from it."""
