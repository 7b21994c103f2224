SELECT * FROM json_census
