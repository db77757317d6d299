-- The latest price of each known date, location and product, unless that price is null.
SELECT date, location_key, product, price
FROM bronze_prices_daily
WHERE date IS NOT NULL AND location_key IS NOT NULL AND product IS NOT NULL
QUALIFY price IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY date, location_key, product
    ORDER BY ingested_at DESC NULLS LAST, price DESC NULLS LAST)
