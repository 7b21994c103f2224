SELECT format('accidents_{}_to_{}.csv', place // 10000 * 10000, place // 10000 * 10000 + 10000) AS file_name,
       count(*) AS n_rows, arg_min(id, place) AS first_id, arg_max(id, place) AS last_id,
       coalesce(sum(length(description)), 0)::BIGINT AS description_chars
FROM (SELECT *, row_number() OVER (ORDER BY length(id), id) - 1 AS place FROM raw_accidents)
GROUP BY ALL
