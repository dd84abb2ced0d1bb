WITH costs AS (
    SELECT bid, r.ccnum, cost, (daily * days - deposit)::DECIMAL(18, 2) AS due
    FROM returned r JOIN bookings USING (bid) JOIN car_models USING (brand, model)
), brands AS (
    SELECT c.brand AS given, b.brand AS booked
    FROM assigns JOIN bookings b USING (bid) JOIN car_details c USING (plate)
), actual(name, cells) AS (
    SELECT 'return_staff', [bid::VARCHAR, eid::VARCHAR] FROM returned
    UNION ALL SELECT 'return_cost', [bid::VARCHAR, ccnum, cost::VARCHAR] FROM costs
    UNION ALL SELECT 'assigned_brand', [given] FROM brands
), expected(name, cells) AS (
    SELECT 'return_staff', [bid::VARCHAR, eid::VARCHAR] FROM handover
    UNION ALL SELECT 'return_cost', [bid::VARCHAR, ccnum, due::VARCHAR] FROM costs
    UNION ALL SELECT 'assigned_brand', [booked] FROM brands
), counted AS (
    SELECT comparison,
        (SELECT count(*) FROM actual WHERE name = comparison) AS n_actual,
        (SELECT count(*) FROM expected WHERE name = comparison) AS n_expected,
        (SELECT count(*) FROM (FROM actual EXCEPT FROM expected) WHERE name = comparison)
            AS only_actual,
        (SELECT count(*) FROM (FROM expected EXCEPT FROM actual) WHERE name = comparison)
            AS only_expected
    FROM (VALUES ('return_staff'), ('return_cost'), ('assigned_brand')) AS names(comparison)
)
SELECT *,
    CASE WHEN n_actual != n_expected THEN 'Mismatch length'
         WHEN only_actual > 0 OR only_expected > 0 THEN 'Mismatch body'
         ELSE 'Correct' END AS verdict
FROM counted
