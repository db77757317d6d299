WITH fates AS (
    SELECT url, sheet_idx, CASE
        WHEN coalesce(state, '') = '' OR coalesce(municipality, '') = '' THEN 'no_place'
        WHEN regexp_matches(product_label, 'GASOLINA|ETANOL') IS NOT TRUE THEN 'other_product'
        WHEN date IS NULL THEN 'bad_date'
        WHEN price IS NULL THEN 'bad_price'
        ELSE 'kept' END AS fate
    FROM (@{price_records}))
SELECT url, sheet_idx, count(*) AS data_rows,
       count(*) FILTER (fate = 'no_place') AS no_place,
       count(*) FILTER (fate = 'other_product') AS other_product,
       count(*) FILTER (fate = 'bad_date') AS bad_date,
       count(*) FILTER (fate = 'bad_price') AS bad_price,
       count(*) FILTER (fate = 'kept') AS kept
FROM fates
GROUP BY url, sheet_idx
