"""Analytics reports on the data lake.

A parameter named ``star`` takes `Lake.star()` or `plans.fact.star_rows`. One named ``accidents`` takes raw
rows, for reports that need times of day, streets or coordinates, which are stored only in the raw lake.
"""
