SELECT DISTINCT seq,
    nullif(len(eids), 0)::INT AS n_eids,
    nullif(len(enames), 0)::INT AS n_enames,
    nullif(len(ephones), 0)::INT AS n_ephones,
    nullif(len(zips), 0)::INT AS n_zips,
    nullif(len(pdvls), 0)::INT AS n_pdvls
FROM requests
WHERE kind = 'add_employees'
