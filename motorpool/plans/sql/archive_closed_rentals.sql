WITH closed AS (
    SELECT bid, strftime(sdate + days, '%Y-%m') AS month
    FROM bookings JOIN assigns USING (bid) JOIN handover USING (bid) JOIN returned USING (bid)
    LEFT JOIN hires USING (bid)
    WHERE sdate + days < DATE '2024-04-01' AND (todate IS NULL OR todate < DATE '2024-04-01')
), records AS (
    SELECT 'bookings' AS table_name, bid FROM bookings
    UNION ALL SELECT 'assigns', bid FROM assigns
    UNION ALL SELECT 'handover', bid FROM handover
    UNION ALL SELECT 'returned', bid FROM returned
    UNION ALL SELECT 'hires', bid FROM hires
)
SELECT table_name, coalesce(month, 'live') AS place, count(*) AS n_rows,
       min(bid) AS first_bid, max(bid) AS last_bid
FROM records LEFT JOIN closed USING (bid)
GROUP BY ALL
