SELECT bid, eid, (todate - fromdate + 1)::INT AS hire_days, (10 * hire_days)::DECIMAL(38, 2) AS fee
FROM hires
