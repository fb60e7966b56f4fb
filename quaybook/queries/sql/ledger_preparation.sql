SELECT row_id, regexp_replace(t.doc_no, '\.0$', '') AS doc_no, upper(t.doc_type) AS doc_type, vessel_key, client_key,
    bl_date, amount, abs(coalesce(balance, 0))::DECIMAL(18, 2) AS open_amount,
    (abs(coalesce(amount, 0)) - open_amount)::DECIMAL(18, 2) AS collected, (SELECT as_of FROM reporting_day) AS as_of
FROM ledger_notes n
JOIN tidy_ledger t USING (row_id)
JOIN vessel_names v ON v.vessel IS NOT DISTINCT FROM n.vessel
JOIN client_spellings c ON c.client IS NOT DISTINCT FROM n.client
WHERE bl_date >= DATE '2024-01-01'
