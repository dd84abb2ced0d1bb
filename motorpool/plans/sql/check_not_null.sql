WITH required(table_name, column_names) AS (VALUES
    ('customers', ['email', 'dob', 'address', 'fsname', 'lsname']),
    ('locations', ['zip', 'lname', 'laddr']),
    ('employees', ['eid', 'ename', 'zip']),
    ('drivers', ['eid', 'pdvl']),
    ('car_models', ['brand', 'model', 'capacity', 'deposit', 'daily']),
    ('car_details', ['plate', 'color', 'brand', 'model', 'zip']),
    ('bookings', ['bid', 'sdate', 'days', 'email', 'ccnum', 'bdate', 'brand', 'model', 'zip']),
    ('assigns', ['bid', 'plate']),
    ('handover', ['bid', 'eid']),
    ('returned', ['bid', 'eid', 'cost']),
    ('hires', ['bid', 'eid', 'fromdate', 'todate', 'ccnum'])
), cells AS (
    FROM (SELECT DISTINCT seq, kind, COLUMNS(* EXCLUDE (seq, kind, sent_at))::VARCHAR FROM requests)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (seq, kind))))
)
SELECT seq, table_name, column_name, IF(cell IS NULL, 'null', 'bad_date') AS problem
FROM cells JOIN required ON kind = table_name AND list_contains(column_names, column_name)
WHERE cell IS NULL
   OR column_name IN ('dob', 'sdate', 'bdate', 'fromdate', 'todate')
  AND CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') THEN try_cast(cell AS DATE) END IS NULL
