WITH holders(table_name, column_name, duplicate_value, seq) AS (
    SELECT 'locations', 'lname', lname, NULL::BIGINT FROM locations
    UNION ALL SELECT DISTINCT kind, 'lname', lname, seq FROM requests WHERE kind = 'locations'
    UNION ALL SELECT 'drivers', 'pdvl', pdvl, NULL FROM drivers
    UNION ALL SELECT DISTINCT kind, 'pdvl', pdvl, seq FROM requests WHERE kind = 'drivers'
)
SELECT table_name, column_name, duplicate_value,
    count(*) - count(seq) AS n_stored, count(seq) AS n_requests, min(seq) AS first_seq
FROM holders
WHERE duplicate_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
