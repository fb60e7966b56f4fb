WITH sums AS (
    SELECT count(*) FILTER (amount_check = 'OK') AS ok_claims,
        count(*) FILTER (amount_check = 'UNDER_BILLED') AS under_billed,
        count(*) FILTER (amount_check = 'OVER_BILLED') AS over_billed,
        coalesce(sum(gap), 0)::DECIMAL(28, 2) AS gap_total,
        coalesce(sum(abs(gap)) FILTER (amount_check <> 'OK'), 0)::DECIMAL(28, 2) AS failed_gap_total,
        count(*) FILTER (has_surplus) AS surplus_claims, count(*) FILTER (match_method = 'NEAR') AS near_claims,
        coalesce(sum(cited_listed), 0)::BIGINT AS cited_listed, coalesce(sum(cited_found), 0)::BIGINT AS cited_found
    FROM claim_facts
)
SELECT *, cited_listed - cited_found AS cited_missing,
    if(cited_listed = 0, 0, (2000 * cited_found + cited_listed) // (2 * cited_listed) * 0.1)::DECIMAL(4, 1) AS found_pct
FROM sums
