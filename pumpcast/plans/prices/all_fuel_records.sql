-- The records that price gasoline or ethanol on a known date.
SELECT *, if(product_label LIKE '%GASOLINA%', 'gasolina', 'etanol') AS product
FROM (@{all_price_records})
WHERE date IS NOT NULL AND price IS NOT NULL
    AND regexp_matches(product_label, 'GASOLINA|ETANOL')
