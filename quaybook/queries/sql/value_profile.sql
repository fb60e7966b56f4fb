SELECT table_name, column_name, row_number() OVER (same_column ORDER BY min(row_id))::INT AS first_seen, cell_text,
    count(*) AS frequency, count(*) OVER same_column <= 12 AS is_complete
FROM table_cells WHERE table_name <> 'port_calls' AND data_type = 'VARCHAR' AND cell_text IS NOT NULL
GROUP BY table_name, column_name, cell_text
WINDOW same_column AS (PARTITION BY table_name, column_name)
QUALIFY is_complete OR first_seen <= 4
