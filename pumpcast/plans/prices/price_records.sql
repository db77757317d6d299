SELECT * EXCLUDE (header_row) FROM (@{all_price_records}) WHERE header_row < 120
