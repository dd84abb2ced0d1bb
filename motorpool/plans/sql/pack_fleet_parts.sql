WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY brand, model ORDER BY plate) - 1) // 50 AS part FROM car_details
), parts AS (
    SELECT brand, model, part, list(plate ORDER BY plate) AS plates, list(color ORDER BY plate) AS colors,
           list(pyear ORDER BY plate) AS pyears, list(zip ORDER BY plate) AS zips
    FROM numbered GROUP BY ALL
)
SELECT brand, model, capacity, deposit, daily, coalesce(plates, []) AS plates, coalesce(colors, []) AS colors,
       coalesce(pyears, []) AS pyears, coalesce(zips, []) AS zips, coalesce(part, 0) AS part
FROM car_models LEFT JOIN parts USING (brand, model)
