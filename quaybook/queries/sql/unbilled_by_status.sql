SELECT claim_status, coalesce(year(bl_start)::VARCHAR, 'ALL') AS bl_year, count(*) AS claims,
    sum(claimed)::DECIMAL(28, 2) AS claimed
FROM claim_facts WHERE billing_status = 'NOT_BILLED'
GROUP BY claim_status, ROLLUP (year(bl_start))
