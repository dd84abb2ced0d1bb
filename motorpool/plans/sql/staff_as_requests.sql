SELECT eid, [eid] AS eids, [ename] AS enames, [ephone] AS ephones, [zip] AS zips,
    IF(pdvl IS NULL, [], [pdvl]) AS pdvls
FROM employees LEFT JOIN drivers USING (eid)
