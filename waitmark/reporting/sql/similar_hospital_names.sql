WITH compared AS (
    SELECT hospital_id, hospital_name, province_code, city, lower(hospital_name) AS name, 'hopital generale' AS sought,
           list_distinct([substr(name, start, 3) FOR start IN range(1, length(name) - 1)]) AS own,
           list_distinct([substr(sought, start, 3) FOR start IN range(1, length(sought) - 1)]) AS wanted,
           len(list_intersect(own, wanted)) AS shared
    FROM dim_hospitals
)
SELECT hospital_id, hospital_name, province_code, city, shared / (len(own) + len(wanted) - shared) AS similarity
FROM compared
WHERE shared > 0
ORDER BY similarity DESC, hospital_id
LIMIT 20
