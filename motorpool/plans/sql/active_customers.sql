SELECT email, fsname, lsname
FROM customers c
WHERE EXISTS (
    SELECT 1 FROM bookings b
    WHERE b.email = c.email AND bdate BETWEEN DATE '2024-01-15' AND DATE '2024-01-31'
)
