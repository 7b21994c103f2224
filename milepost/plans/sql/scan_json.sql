SELECT * EXCLUDE ("count"), "count" AS group_count FROM census
