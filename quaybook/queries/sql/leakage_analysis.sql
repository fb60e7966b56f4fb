SELECT claim_id, vessel_key, bl_start, freight_paid, claimed, billed, collected, open_amount, age_days, leakage_type,
    direction, exposed, receivable, payable, is_stale, has_surplus
FROM leakage_facts
