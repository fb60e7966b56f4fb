SELECT claim_id, vessel_key, bl_start, type_key, claimed, billed, collected, open_amount, leakage_type, direction,
    exposed, receivable, payable
FROM leakage_facts
