WITH asked AS (
    SELECT DISTINCT seq, bid,
        CASE WHEN regexp_full_match(fromdate, '\d{4}-\d\d-\d\d')
            THEN try_cast(fromdate AS DATE) END AS f,
        CASE WHEN regexp_full_match(todate, '\d{4}-\d\d-\d\d')
            THEN try_cast(todate AS DATE) END AS t
    FROM requests
    WHERE kind = 'hires'
), known AS (
    SELECT seq, f, t, least(f, t) AS lo, greatest(f, t) AS hi, sdate AS s, sdate + days AS e
    FROM asked JOIN bookings USING (bid)
    WHERE f IS NOT NULL AND t IS NOT NULL
)
SELECT seq, bid,
    lo = s OR (lo < e AND s < hi) AS half_open_overlap,
    known.f <= e AND s <= known.t AS closed_overlap,
    lo = s OR (lo <= e AND s < hi) AS turnaround_overlap,
    known.f >= s AND known.t <= e AS inside_booking
FROM asked LEFT JOIN known USING (seq)
