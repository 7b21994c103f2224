SELECT * FROM csv_accidents
