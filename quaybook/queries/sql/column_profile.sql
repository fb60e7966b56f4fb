WITH typed AS (
    SELECT *, CASE WHEN data_type = 'VARCHAR' THEN 'TEXT' WHEN data_type IN ('DATE', 'TIMESTAMP') THEN 'DATE'
        ELSE 'NUMBER' END AS column_kind,
        if(column_kind = 'NUMBER', cell_text, NULL)::DECIMAL(38, 4) AS number,
        if(column_kind = 'DATE', cell_text, NULL)::TIMESTAMP::DATE AS moment
    FROM table_cells WHERE table_name <> 'complaints'
)
SELECT table_name, column_name, column_kind, count(cell_text) AS filled, count(DISTINCT cell_text) AS distinct_values,
    ((2000 * (count(*) - filled) + count(*)) // (2 * count(*)) * 0.1)::DECIMAL(4, 1) AS null_pct,
    min(number)::DOUBLE AS min_number, max(number)::DOUBLE AS max_number, sum(number)::DOUBLE AS total,
    if(column_kind = 'NUMBER', count(*) FILTER (number < 0), NULL) AS negatives, min(moment) AS min_date,
    max(moment) AS max_date,
    if(column_kind = 'TEXT', count(*) FILTER (regexp_matches(cell_text, '\d/\d{1,2}/\d{4}')), NULL) AS text_dates,
    if(column_kind = 'TEXT', count(*) FILTER (regexp_full_match(cell_text, '$SPACE*-?\d[\d \x{202F}]*[,.]\d+$SPACE*')),
        NULL) AS text_numbers,
    if(column_kind = 'TEXT', count(*) FILTER (regexp_matches(cell_text, '$PADDING')), NULL) AS padded,
    if(column_kind = 'TEXT', count(*) FILTER (regexp_matches(cell_text, '\d{4}$SPACE*-$SPACE*\d{1,2}/')), NULL)
        AS date_ranges
FROM typed GROUP BY table_name, column_name, column_kind
