SELECT url, sheet_idx, row_idx,
       coalesce(list_aggregate(names, 'string_agg', ' | '), '') AS row_text,
       (contains(row_text, 'estado') OR contains(row_text, 'uf'))
           AND contains(row_text, 'produto') AND contains(row_text, 'municip') AS header_like
FROM (@{normalized_sheet_cells})
