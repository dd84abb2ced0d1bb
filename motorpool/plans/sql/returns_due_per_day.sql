SELECT zip, sdate + days AS due_on, count(*) AS n_due FROM bookings GROUP BY ALL
