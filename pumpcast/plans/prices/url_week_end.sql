-- An expression: the last day of the week that the column `url` names.
try_cast(
    regexp_extract(url, 'resumo_semanal_lpc_\d{4}-\d\d-\d\d_(\d{4}-\d\d-\d\d)\.xlsx', 1) AS DATE)
