SELECT hospital_type, urban_rural, count(*) AS hospital_count, round(avg(bed_count))::INT AS avg_beds,
       round(1000 * count(*) / (SELECT count(*) FROM dim_hospitals)) / 10 AS pct_of_total
FROM dim_hospitals
GROUP BY hospital_type, urban_rural
