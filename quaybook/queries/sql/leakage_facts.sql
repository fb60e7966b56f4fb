-- Everything known about each claim after the leakage analysis.
SELECT c.*, freight_paid, direction, (as_of - bl_start)::INT AS age_days,
    CASE WHEN doc_count = 0 THEN CASE WHEN claim_status <> 'NOT_STARTED' THEN 'T2' WHEN age_days <= 180 THEN 'T1'
        ELSE 'T1b' END
        WHEN amount_check <> 'OK' THEN 'T3' WHEN open_amount <= 1 THEN 'T0' WHEN collected <= 1 THEN 'T4' ELSE 'T5' END
            AS leakage_type,
    if(doc_count = 0, claimed, open_amount) AS exposed,
    if(direction = 'RECEIVABLE', exposed, 0)::DECIMAL(28, 2) AS receivable,
    if(direction = 'PAYABLE', exposed, 0)::DECIMAL(28, 2) AS payable,
    doc_count = 0 AND age_days > 180 AS is_stale
FROM claim_facts c
JOIN flow_direction USING (claim_id)
LEFT JOIN voyage_freight USING (vessel_key, bl_start)
JOIN reporting_day ON true
