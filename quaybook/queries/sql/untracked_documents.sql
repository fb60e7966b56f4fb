WITH notes AS (
    SELECT d.*, n.created,
        if(row_number() OVER (PARTITION BY vessel_key, d.bl_date, d.doc_type, t.client ORDER BY row_id) = 1,
            nullif(t.client, ''), NULL) AS new_client,
        if(row_number() OVER (PARTITION BY vessel_key, d.bl_date, d.doc_type, t.entity ORDER BY row_id) = 1,
            nullif(t.entity, ''), NULL) AS new_entity,
        if(row_number() OVER (PARTITION BY vessel_key, d.bl_date, d.doc_type, t.sales_region ORDER BY row_id) = 1,
            nullif(t.sales_region, ''), NULL) AS new_region
    FROM ledger_preparation d JOIN ledger_notes n USING (row_id) JOIN tidy_ledger t USING (row_id)
    WHERE row_id NOT IN (SELECT doc_row_id FROM document_matching)
)
SELECT vessel_key, bl_date, doc_type, count(*) AS doc_count, string_agg(doc_no, ' ; ' ORDER BY row_id) AS doc_numbers,
    coalesce(string_agg(new_client, ' ; ' ORDER BY row_id), '') AS client_names,
    coalesce(string_agg(new_entity, ' ; ' ORDER BY row_id), '') AS entities,
    coalesce(string_agg(new_region, ' ; ' ORDER BY row_id), '') AS regions,
    sum(amount)::DECIMAL(28, 2) AS amount, sum(collected)::DECIMAL(28, 2) AS collected,
    sum(open_amount)::DECIMAL(28, 2) AS open_amount, max(created) AS last_created,
    bool_or(vessel_key IN (SELECT vessel_key FROM claim_keys)) AS vessel_tracked
FROM notes GROUP BY ALL
