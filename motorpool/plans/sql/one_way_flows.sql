WITH routes AS (
    SELECT b.zip AS from_zip, e.zip AS to_zip, count(*) AS n_rentals
    FROM returned JOIN bookings b USING (bid) JOIN employees e USING (eid)
    WHERE b.zip != e.zip
    GROUP BY ALL
)
SELECT r.*, r.n_rentals - coalesce(back.n_rentals, 0) AS net_rentals
FROM routes r LEFT JOIN routes back ON back.from_zip = r.to_zip AND back.to_zip = r.from_zip
