SELECT substr(lower(hospital_name), start, 3) AS trigram, count(DISTINCT hospital_id) AS hospitals
FROM dim_hospitals, unnest(generate_series(1, greatest(length(lower(hospital_name)), 1))) AS starts(start)
GROUP BY trigram
