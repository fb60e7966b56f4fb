-- Every ledger row's vessel key, spelling and hull number.
SELECT vessel_key, spelling, nullif(regexp_replace(t.imo, '\.0$', ''), '') AS imo
FROM ledger_notes n JOIN tidy_ledger t USING (row_id) JOIN vessel_names v ON v.vessel IS NOT DISTINCT FROM n.vessel
