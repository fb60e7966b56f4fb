WITH both_sides AS (
    SELECT 'LEFT' AS side, row_id, vessel, bl_text, amount,
        client FROM claim_tracker JOIN tracker_cleansing USING (row_id)
    UNION ALL SELECT 'RIGHT', row_id, vessel, bl_date::VARCHAR, amount, client FROM ledger_notes
)
SELECT side, n.normal AS name_key, d.normal AS date_key, count(*) AS row_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total,
    first(client ORDER BY row_id) FILTER (client IS NOT NULL) AS first_client
FROM both_sides
JOIN comparison_keys n ON n.written IS NOT DISTINCT FROM vessel
JOIN comparison_keys d ON d.written IS NOT DISTINCT FROM bl_text
GROUP BY ALL
