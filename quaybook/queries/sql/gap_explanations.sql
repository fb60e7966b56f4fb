SELECT claim_id, vessel_key, bl_start, claimed, billed, gap,
    CASE WHEN EXISTS (FROM probable_typos JOIN claim_keys k USING (claim_id)
            WHERE k.vessel_key = c.vessel_key AND k.bl_start = c.bl_start) THEN 'TYPO'
        WHEN has_surplus THEN 'SURPLUS' ELSE amount_check END AS cause
FROM claim_facts c WHERE amount_check IN ('UNDER_BILLED', 'OVER_BILLED')
