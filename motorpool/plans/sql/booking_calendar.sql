SELECT bid, bdate AS booked_on, sdate AS pickup_on, sdate + days AS due_on,
    (sdate - bdate)::INT AS lead_days
FROM bookings
