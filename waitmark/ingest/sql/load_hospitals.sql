WITH cells AS (
    SELECT line_no, if(COLUMNS(* EXCLUDE line_no) IN ('', 'NA', 'N/A', 'NaN', 'NULL'), NULL, COLUMNS(* EXCLUDE line_no))
    FROM raw_hospitals
), typed AS (
    SELECT *, if(regexp_full_match(COLUMNS('^(hospital_id|bed_count|established_year)$'),
                                   ' *[+-]?[0-9]+(\.[0-9]+)? *'),
                 try_cast(trim(COLUMNS('^(hospital_id|bed_count|established_year)$')) AS DECIMAL(38, 0)), NULL)
               AS "\1_value"
    FROM cells
)
SELECT try_cast(hospital_id_value AS BIGINT) AS hospital_id, hospital_name, province_code, province_name, health_region,
       city, hospital_type, urban_rural, bed_count_value::INT AS bed_count, established_year_value::INT AS established_year
FROM typed
WHERE try_cast(hospital_id_value AS BIGINT) IS NOT NULL
  AND length(hospital_name) <= 120 AND length(province_code) <= 2 AND length(province_name) <= 40
  AND length(health_region) <= 60 AND length(city) <= 60
  AND hospital_type IN ('Teaching', 'Community', 'Rural', 'Specialty') AND urban_rural IN ('Urban', 'Rural')
  AND bed_count_value BETWEEN 1 AND 32767
  AND (typed.established_year IS NULL OR established_year_value BETWEEN -32768 AND 32767)
QUALIFY row_number() OVER (PARTITION BY hospital_id_value ORDER BY line_no) = 1
