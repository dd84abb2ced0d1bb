SELECT column_name, text, count(*) AS n_deliveries,
    CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_cast(text AS DATE) END AS read_as
FROM requests UNPIVOT (text FOR column_name IN (dob, sdate, bdate, fromdate, todate))
GROUP BY column_name, text
