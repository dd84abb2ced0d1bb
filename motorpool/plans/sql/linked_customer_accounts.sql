WITH RECURSIVE uses AS (
    SELECT DISTINCT email, ccnum FROM bookings
), links AS (
    SELECT DISTINCT a.email AS near, b.email AS far FROM uses a JOIN uses b USING (ccnum)
), reached(origin, email) AS (
    SELECT DISTINCT email, email FROM uses
    UNION
    SELECT origin, far FROM reached JOIN links ON near = email WHERE far > origin
), members AS (
    SELECT email, min(origin) AS group_email FROM reached GROUP BY email
), sizes AS (
    SELECT group_email, count(DISTINCT email) AS n_accounts, count(DISTINCT ccnum) AS n_cards
    FROM members JOIN uses USING (email)
    GROUP BY group_email
)
SELECT email, group_email, n_accounts, n_cards FROM members JOIN sizes USING (group_email)
