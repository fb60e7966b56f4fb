-- The wording of each control is left out.
WITH counts AS (
    SELECT [
        ((SELECT sum(claimed) FROM leakage_summary WHERE dimension = 'LEAKAGE_TYPE')
            IS DISTINCT FROM (SELECT sum(claimed) FROM claim_reconciliation))::BIGINT,
        ((SELECT coalesce(sum(claims), 0) FROM leakage_summary WHERE dimension = 'LEAKAGE_TYPE')
            <> (SELECT count(*) FROM claim_reconciliation))::BIGINT,
        (SELECT count(*) FROM (SELECT doc_no FROM document_matching WHERE is_retained
            GROUP BY doc_no HAVING count(*) > 1)),
        (SELECT count(*) FROM document_matching WHERE is_retained AND doc_row_id NOT
            IN (SELECT row_id FROM ledger_preparation)),
        (SELECT count(*) FROM tracker_detail WHERE line_scope = 'IN_SCOPE' AND claim_id IS NULL),
        (SELECT count(*) FROM claim_facts WHERE abs(debits - credits - billed) >= 0.02),
        (SELECT count(*) FROM claim_facts WHERE abs(collected + open_amount - billed) >= 0.02),
        (SELECT count(*) FROM claim_facts WHERE billing_status = 'NOT_BILLED' AND claim_status = 'PAID'
            AND cited_numbers = ''),
        (SELECT count(*) FROM claim_facts WHERE claimed < 0),
        (SELECT count(*) FROM claim_facts WHERE claimed = 0),
        (SELECT count(*) FROM claim_facts WHERE line_count > 1),
        (SELECT count(*) FROM document_delays WHERE days_to_issue < 0),
        (SELECT count(*) FROM reissued_batches WHERE previous_is_open),
        (SELECT count(*) FROM vessel_registry WHERE spelling_count > 1),
        (SELECT count(*) FROM imo_conflicts),
        (SELECT count(*) = 0 FROM freight_invoices)::BIGINT
    ] AS found
)
SELECT i::INT AS control_no, found[i] AS violations,
    found[i] = 0 OR i = 11 AS passed FROM counts JOIN range(1, 17) AS r(i) ON true
