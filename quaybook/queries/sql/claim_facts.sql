-- Everything known about each claim after the reconciliation.
SELECT r.*, claim_status, vessels, claim_types, client_names, regions, cited_numbers, incoterm, cited_listed,
    cited_found,
    claim_id IN (SELECT claim_id FROM document_matching WHERE NOT is_retained) AS has_surplus
FROM claim_reconciliation r JOIN claim_keys USING (claim_id) JOIN match_methods USING (claim_id)
