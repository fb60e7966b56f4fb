WITH items AS (
    SELECT claim_id, row_id,
        unnest(['sources', 'line_statuses', 'origins', 'products', 'sales_invoices', 'remarks']) AS list_name,
        unnest([t.file_rank || ': ' || sheet, line_status, origin, product, sales_invoice, remark]) AS written
    FROM claim_lines JOIN claim_tracker t USING (row_id)
    UNION ALL
    SELECT claim_id, row_id,
        unnest(['note_types', 'note_dates', 'note_clients', 'note_entities', 'note_regions', 'currencies']),
        unnest([d.doc_type, created::VARCHAR, client, entity, sales_region, currency])
    FROM document_matching JOIN ledger_preparation d ON row_id = doc_row_id JOIN ledger_notes USING (row_id)
    WHERE is_retained
), firsts AS (
    SELECT claim_id, list_name, min(row_id) AS first_row,
        regexp_replace(regexp_replace(written, '$DEBRIS', '', 'g'), '$PADDING', '', 'g') AS item
    FROM items WHERE item <> '' GROUP BY ALL
)
SELECT claim_id, list_name, row_number() OVER (PARTITION BY claim_id, list_name ORDER BY first_row) AS position, item
FROM firsts
