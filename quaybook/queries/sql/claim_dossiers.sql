SELECT r.*, claim_status, vessels, claim_types, client_names, regions, delivery_modes, incoterm,
    cited_numbers, cited_listed, cited_found, cited_matched,
    coalesce(surplus_count, 0) AS surplus_count, coalesce(surplus_amount, 0)::DECIMAL(28, 2) AS surplus_amount,
    coalesce(surplus_numbers, '') AS surplus_numbers
FROM claim_reconciliation r
JOIN claim_keys USING (claim_id)
JOIN match_methods USING (claim_id)
LEFT JOIN surplus_alerts USING (claim_id)
