WITH counting AS (
    SELECT * FROM hires WHERE fromdate <= DATE '2024-01-31' AND todate >= DATE '2024-01-15'
)
SELECT eid, pdvl, count(bid) AS n_hires,
    coalesce(sum(todate - fromdate + 1), 0)::BIGINT AS hire_days,
    (10 * hire_days)::DECIMAL(38, 2) AS revenue
FROM drivers FULL JOIN counting USING (eid)
GROUP BY eid, pdvl
