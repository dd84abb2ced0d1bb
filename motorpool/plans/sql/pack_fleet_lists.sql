SELECT brand, model, capacity, deposit, daily,
    coalesce(list(plate ORDER BY plate) FILTER (plate IS NOT NULL), []) AS plates,
    coalesce(list(color ORDER BY plate) FILTER (plate IS NOT NULL), []) AS colors,
    coalesce(list(pyear ORDER BY plate) FILTER (plate IS NOT NULL), []) AS pyears,
    coalesce(list(zip ORDER BY plate) FILTER (plate IS NOT NULL), []) AS zips
FROM car_models LEFT JOIN car_details USING (brand, model)
GROUP BY ALL
