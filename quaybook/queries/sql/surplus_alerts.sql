SELECT claim_id, c.vessel_key, bl_start, type_key, claimed, billed, count(*) AS surplus_count,
    sum(amount)::DECIMAL(28, 2) AS surplus_amount, string_agg(d.doc_no, ' ; ' ORDER BY d.row_id) AS surplus_numbers
FROM claim_reconciliation c JOIN document_matching USING (claim_id) JOIN ledger_preparation d ON d.row_id = doc_row_id
WHERE NOT is_retained GROUP BY ALL
