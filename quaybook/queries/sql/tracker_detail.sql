SELECT m.row_id, m.file_rank, regexp_replace(vessel, '$DEBRIS', '', 'g') AS vessel,
    regexp_replace(bl_text, '$DEBRIS', '', 'g') AS bl_text,
    regexp_replace(amount_text, '$DEBRIS', '', 'g') AS amount_text,
    l.bl_start, l.bl_end, l.amount, l.line_scope, claim_id, coalesce(billing_status, 'OUT_OF_SCOPE') AS billing_status,
    match_method
FROM tracker_merge m
JOIN claim_tracker USING (row_id)
JOIN coded_lines l USING (row_id)
LEFT JOIN claim_lines USING (row_id)
LEFT JOIN claim_reconciliation USING (claim_id)
