WITH signups AS (
    SELECT DISTINCT seq,
        CASE WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d') THEN try_cast(dob AS DATE) END AS dob
    FROM requests
    WHERE kind = 'customers'
)
SELECT *, dob::TIMESTAMP < TIMESTAMP '2024-10-01 12:00:00' AS is_born FROM signups
