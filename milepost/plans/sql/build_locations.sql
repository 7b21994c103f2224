SELECT row_number() OVER (
           ORDER BY state NULLS FIRST, county NULLS FIRST, city NULLS FIRST,
                    zipcode NULLS FIRST, street NULLS FIRST, side NULLS FIRST
       ) AS location_id, *
FROM (
    SELECT state, county, city, nullif(regexp_extract(zipcode, '^[0-9]{5}'), '') AS zipcode,
           nullif(trim(street, ' '), '') AS street, side, count(*) AS n_accidents
    FROM listed
    GROUP BY ALL
)
