SELECT DISTINCT seq, pos::INT AS pos, eids[pos] AS eid, enames[pos] AS ename,
    ephones[pos] AS ephone, zips[pos] AS zip, pdvls[pos] AS pdvl
FROM (SELECT *, generate_subscripts(eids, 1) AS pos FROM requests WHERE kind = 'add_employees')
