WITH spans AS (
    SELECT 'bookings' AS table_name, sdate AS first_day, sdate + days AS last_day FROM bookings
    UNION ALL
    SELECT 'hires', fromdate, todate FROM hires
), reaches AS (
    SELECT *, CASE WHEN date_diff('month', first_day, last_day) <= 1 THEN INTERVAL 1 MONTH
        WHEN date_diff('month', first_day, last_day) <= 12 THEN INTERVAL 1 YEAR END AS reach
    FROM spans
)
SELECT table_name,
    strftime(first_day, '%Y%m')::INTEGER AS start_month,
    coalesce(strftime(first_day + reach, '%Y%m')::INTEGER, 999999999) AS end_month,
    count(*) AS n_rows
FROM reaches
GROUP BY ALL
