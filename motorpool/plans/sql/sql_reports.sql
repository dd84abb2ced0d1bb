WITH asked(n, a, b) AS (VALUES
    (5, DATE '2024-01-15', DATE '2024-01-31'),
    (400, DATE '2024-02-29', DATE '2024-02-29'),
    (500, DATE '2023-07-01', DATE '2024-12-31')
), amounts AS (
    SELECT a, b, c.zip, coalesce(sum(daily * days), 0) - 100 AS amount
    FROM asked, bookings
    JOIN assigns USING (bid)
    JOIN car_details c USING (plate)
    LEFT JOIN car_models m ON (m.brand, m.model) = (c.brand, c.model)
    WHERE sdate <= b AND sdate + days > a
    GROUP BY a, b, c.zip, plate
    UNION ALL
    SELECT a, b, zip, 10 * (todate - fromdate + 1)
    FROM asked, hires LEFT JOIN assigns USING (bid) LEFT JOIN car_details USING (plate)
    WHERE fromdate <= b AND todate >= a
), revenues AS (
    SELECT p.*, zip, lname,
        (SELECT coalesce(sum(amount), 0) FROM amounts x
            WHERE (x.a, x.b, x.zip) = (p.a, p.b, l.zip))::DECIMAL(38, 2) AS revenue,
        (SELECT coalesce(sum(amount), 0) FROM amounts x
            WHERE (x.a, x.b) = (p.a, p.b))::DECIMAL(38, 2) AS total_revenue
    FROM asked p, locations l
), ranked AS (
    SELECT *, (count(*) OVER (PARTITION BY a, b ORDER BY revenue DESC))::INTEGER AS rank
    FROM revenues
)
SELECT a AS period_start, b AS period_end, zip, lname, revenue, total_revenue,
    CASE WHEN rank <= n THEN rank END AS top_rank
FROM ranked
