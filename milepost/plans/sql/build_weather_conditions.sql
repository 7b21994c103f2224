SELECT * FROM landed_weather
