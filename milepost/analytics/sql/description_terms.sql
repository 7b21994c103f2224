SELECT term, count(*) AS n_accidents, count(*) FILTER (severe) AS n_severe,
       avg(severe::INTEGER) / (SELECT nullif(avg(severe::INTEGER), 0) FROM listed) AS lift
FROM (
    SELECT DISTINCT id, severe, lower(word) AS term
    FROM (SELECT id, severe, unnest(regexp_extract_all(description, '\pL+')) AS word FROM listed)
)
GROUP BY term
HAVING count(*) >= 5
