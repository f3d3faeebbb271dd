SELECT province_code, province_name, count(*) AS total_hospitals, sum(bed_count)::BIGINT AS total_beds,
       round(avg(bed_count))::INT AS avg_beds_per_hospital,
       min(bed_count) AS smallest_hospital_beds, max(bed_count) AS largest_hospital_beds
FROM dim_hospitals
GROUP BY ALL
