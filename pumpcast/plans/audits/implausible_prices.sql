SELECT date_day AS date, location_key, product, rule, price, previous_price
FROM (@{gold_fct_prices_weekly}),
     LATERAL (VALUES ('not_positive', price <= 0),
                     ('unknown_product', product NOT IN ('gasolina', 'etanol')),
                     ('not_week_end', dayname(date_day) != 'Saturday'),
                     ('jump', price_ratio > 1.15 OR (price_ratio > 0 AND price_ratio < 1 / 1.15))
             ) rules (rule, is_broken)
WHERE is_broken
