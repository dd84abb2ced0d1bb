SELECT DISTINCT seq, nullif(len(plates), 0)::INT AS pos,
    plates[pos] AS plate, colors[pos] AS color, pyears[pos] AS pyear, zips[pos] AS zip
FROM requests
WHERE kind = 'add_car'
