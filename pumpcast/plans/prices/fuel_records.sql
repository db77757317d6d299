-- The priced records within the daily load's limits on sheets and header rows.
FROM (@{all_fuel_records}) WHERE sheet_idx < 8 AND header_row < 120
