-- DuckDB has no NFKD, so the compatibility characters that the sheets use are spelled out.
SELECT url, sheet_idx, row_idx,
       [regexp_replace(
            strip_accents(translate(replace(
                lower(regexp_replace(cell, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')),
                'ﬁ', 'fi'), 'ºª²³ｐ', 'oa23p')),
            '[\s\p{Z}]+', ' ', 'g')
        FOR cell IN cells] AS names
FROM archive_sheet_rows
