-- What the shipowner was paid for each voyage.
SELECT vessel_key, bl_date AS bl_start, coalesce(sum(paid), 0)::DECIMAL(28, 2) AS freight_paid,
    max(paid_date) AS freight_date
FROM freight_invoices f JOIN vessel_names v ON v.vessel IS NOT DISTINCT FROM f.vessel GROUP BY ALL
