WITH pairs AS (
    SELECT c.claim_id, d.row_id AS doc_row_id, d.doc_no,
        coalesce(expected IS NULL OR list_contains(expected, doc_type), false) AS fits,
        fits AND bl_date BETWEEN bl_start AND bl_end AS is_exact,
        fits AND bl_date BETWEEN bl_start - 3 AND bl_end + 3 AS is_near,
        cited_no IS NOT NULL AS is_cited
    FROM claim_lines c
    JOIN ledger_preparation d USING (vessel_key)
    LEFT JOIN claim_citations n ON n.claim_id = c.claim_id AND n.cited_no = d.doc_no
    WHERE c.row_id = c.claim_id AND (is_near OR is_cited)
), tiers AS (
    SELECT *, CASE WHEN is_exact THEN 'EXACT' WHEN is_near AND NOT bool_or(is_exact) OVER (PARTITION BY claim_id)
        THEN 'NEAR'
        WHEN is_cited THEN 'CITED' END AS match_tier
    FROM pairs
)
SELECT claim_id, doc_row_id, doc_no, match_tier, is_cited,
    is_cited OR NOT bool_or(is_cited) OVER (PARTITION BY claim_id) AS is_retained
FROM tiers WHERE match_tier IS NOT NULL
