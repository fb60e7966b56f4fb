WITH found AS (
    SELECT claim_id, count(DISTINCT doc_no) FILTER (is_cited) AS matched,
        CASE WHEN bool_and(match_tier = 'CITED') THEN 'CITED_ONLY' WHEN bool_or(match_tier = 'CITED')
            THEN 'KEY_PLUS_CITED'
            WHEN bool_or(match_tier = 'EXACT' AND is_cited) THEN 'EXACT_CITED' WHEN bool_or(match_tier = 'EXACT')
                THEN 'EXACT'
            ELSE 'NEAR' END AS how
    FROM document_matching GROUP BY ALL
), numbers AS (
    SELECT claim_id, count(*) AS listed, count(*) FILTER (cited_no IN (SELECT doc_no FROM ledger_preparation)) AS known
    FROM claim_citations GROUP BY ALL
)
SELECT claim_id,
    CASE WHEN how IS NOT NULL THEN how
        WHEN vessel_key NOT IN (SELECT vessel_key FROM ledger_preparation) THEN 'VESSEL_ABSENT'
        WHEN EXISTS (FROM ledger_preparation d
            WHERE d.vessel_key = c.vessel_key AND bl_date BETWEEN bl_start - 3 AND bl_end + 3) THEN 'OTHER_TYPE'
        ELSE 'OTHER_VOYAGE' END AS match_method,
    coalesce(listed, 0) AS cited_listed, coalesce(known, 0) AS cited_found, coalesce(matched, 0) AS cited_matched
FROM claim_keys c LEFT JOIN found USING (claim_id) LEFT JOIN numbers USING (claim_id)
