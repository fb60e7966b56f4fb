WITH due AS (
    SELECT vessel_key, bl_date AS bl_start, sum(computed)::DECIMAL(28, 2) AS contractual
    FROM port_calls p JOIN laytime_calculation USING (row_id)
        JOIN vessel_names v ON v.vessel IS NOT DISTINCT FROM p.vessel
    WHERE outcome = 'DEMURRAGE' GROUP BY ALL
), voyages AS (
    SELECT vessel_key, bl_start AS bl_date, freight_paid, contractual, count(claim_id) AS claims,
        coalesce(sum(claimed), 0)::DECIMAL(28, 2) AS claimed, coalesce(sum(billed), 0)::DECIMAL(28, 2) AS billed,
        coalesce(sum(collected), 0)::DECIMAL(28, 2) AS collected
    FROM voyage_freight
    LEFT JOIN due USING (vessel_key, bl_start)
    LEFT JOIN (FROM claim_reconciliation WHERE type_key = 'ZDS') USING (vessel_key, bl_start)
    WHERE bl_start >= DATE '2024-01-01' GROUP BY ALL
)
SELECT *, (freight_paid - contractual)::DECIMAL(28, 2) AS paid_over_contract,
    (freight_paid - claimed)::DECIMAL(28, 2) AS unclaimed,
    if(freight_paid > 0, collected / freight_paid, NULL)::DOUBLE AS recovery_rate
FROM voyages
