SELECT * FROM landed_text
