-- The merged lines in scope, each with its claim.
SELECT *, min(row_id) OVER (PARTITION BY vessel_key, bl_start, bl_end, type_key) AS claim_id
FROM coded_lines
WHERE line_scope = 'IN_SCOPE' AND row_id IN (SELECT row_id FROM tracker_merge)
