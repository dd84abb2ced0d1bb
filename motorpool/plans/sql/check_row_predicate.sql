WITH typed AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d') THEN try_cast(dob AS DATE) END
            AS dob,
        CASE WHEN regexp_full_match(sdate, '\d{4}-\d\d-\d\d') THEN try_cast(sdate AS DATE) END
            AS sdate,
        CASE WHEN regexp_full_match(bdate, '\d{4}-\d\d-\d\d') THEN try_cast(bdate AS DATE) END
            AS bdate,
        CASE WHEN regexp_full_match(fromdate, '\d{4}-\d\d-\d\d') THEN try_cast(fromdate AS DATE) END
            AS fromdate,
        CASE WHEN regexp_full_match(todate, '\d{4}-\d\d-\d\d') THEN try_cast(todate AS DATE) END
            AS todate
    )
    FROM requests
), tried AS (
    SELECT seq, kind AS table_name, unnest([
        IF(kind = 'customers' AND dob > DATE '2024-10-01', 'dob', NULL),
        IF(kind = 'customers' AND phone NOT BETWEEN 80000000 AND 99999999, 'phone', NULL),
        IF(kind = 'employees' AND ephone NOT BETWEEN 80000000 AND 99999999, 'ephone', NULL),
        IF(kind = 'car_models' AND capacity <= 0, 'capacity', NULL),
        IF(kind = 'car_models' AND deposit <= 0, 'deposit', NULL),
        IF(kind = 'car_models' AND daily <= 0, 'daily', NULL),
        IF(kind = 'car_details' AND pyear <= 1900, 'pyear', NULL),
        IF(kind = 'bookings' AND days <= 0, 'days', NULL),
        IF(kind = 'bookings' AND bdate >= sdate, 'bdate', NULL),
        IF(kind = 'hires' AND todate < fromdate, 'todate', NULL),
        IF(kind = 'returned' AND cost > 0 AND ccnum IS NULL, 'ccnum', NULL)
    ]) AS column_name
    FROM typed
)
SELECT * FROM tried WHERE column_name IS NOT NULL
