SELECT bid, eid, fromdate, todate
FROM hires
WHERE fromdate <= DATE '2024-01-31' AND todate >= DATE '2024-01-15'
