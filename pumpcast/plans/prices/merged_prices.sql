WITH unambiguous AS (
    SELECT * FROM stg_prices_load
    QUALIFY count(*) OVER (PARTITION BY date, location_key, product) = 1)
SELECT * FROM bronze_prices_daily ANTI JOIN unambiguous USING (date, location_key, product)
UNION ALL BY NAME
SELECT unambiguous.* FROM unambiguous JOIN bronze_prices_daily USING (date, location_key, product)
UNION ALL BY NAME
SELECT * FROM stg_prices_load ANTI JOIN bronze_prices_daily USING (date, location_key, product)
