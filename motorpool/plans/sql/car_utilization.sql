WITH idle AS (
    SELECT plate, DATE '2023-07-01' + unnest(range(366))::INT AS day FROM car_details
    EXCEPT
    SELECT plate, sdate + unnest(range(days))::INT FROM assigns JOIN bookings USING (bid)
), numbered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY plate ORDER BY day))::INT AS run FROM idle
), runs AS (
    SELECT plate, min(day) AS first_day, count(*) AS n_days FROM numbered GROUP BY plate, run
)
SELECT plate, (366 - coalesce(sum(n_days), 0))::INT AS busy_days, busy_days / 366 AS utilization,
    coalesce(max(n_days), 0)::INT AS longest_idle_days,
    first(first_day ORDER BY n_days DESC, first_day) AS idle_from
FROM car_details LEFT JOIN runs USING (plate)
GROUP BY plate
