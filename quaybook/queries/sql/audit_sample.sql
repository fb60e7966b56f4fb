-- The wording of the evidence is left out.
WITH picks AS (
    (SELECT 1 AS pick, 'OPEN_BALANCE' AS reason, open_amount AS ranking_amount, * FROM leakage_facts
        WHERE leakage_type IN ('T4', 'T5') ORDER BY 3 DESC, claim_id LIMIT 5)
    UNION ALL (SELECT 2, 'PAID_WITHOUT_DOCUMENT', claimed, * FROM leakage_facts
        WHERE leakage_type = 'T2' AND claim_status = 'PAID' ORDER BY 3 DESC, claim_id LIMIT 5)
    UNION ALL (SELECT 3, 'AMOUNT_GAP', abs(gap), * FROM leakage_facts WHERE leakage_type = 'T3' ORDER BY 3 DESC,
        claim_id LIMIT 3)
    UNION ALL (SELECT 4, 'SURPLUS', billed, * FROM leakage_facts WHERE has_surplus ORDER BY 3 DESC, claim_id LIMIT 2)
    UNION ALL (SELECT 5, 'NOT_STARTED', claimed, * FROM leakage_facts WHERE leakage_type = 'T1b' ORDER BY 3 DESC,
        claim_id LIMIT 3)
)
SELECT row_number() OVER (ORDER BY pick, ranking_amount DESC, claim_id)::INT AS sample_no, reason, claim_id, vessel_key,
    bl_start, leakage_type, ranking_amount
FROM picks
