WITH folded AS (
    SELECT if(k.claims < 3, NULL, group_value) AS regions, k.claims < 3 AS is_other, sum(claims)::BIGINT AS claims,
        sum(unbilled_claims)::BIGINT AS unbilled_claims, sum(claimed)::DECIMAL(28, 2) AS claimed,
        sum(billed)::DECIMAL(28, 2) AS billed, sum(collected)::DECIMAL(28, 2) AS collected,
        sum(open_amount)::DECIMAL(28, 2) AS open_amount
    FROM reconciliation_kpis k WHERE dimension = 'REGIONS' GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY is_other, claimed DESC, regions) AS place, *,
    if(claimed = 0, 0, billed / claimed)::DOUBLE AS billing_rate, billed = 0 AND NOT is_other AS nothing_billed
FROM folded
