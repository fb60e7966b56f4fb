WITH counts AS (
    SELECT count(*) AS tracked_vessels,
        count(*) FILTER (vessel_key NOT IN (SELECT vessel_key FROM ledger_ships)) AS absent_vessels
    FROM (SELECT DISTINCT vessel_key FROM claim_keys)
)
SELECT *,
    if(tracked_vessels = 0, 0, (2000 * absent_vessels + tracked_vessels) // (2 * tracked_vessels) * 0.1)::DECIMAL(4, 1)
        AS absent_pct
FROM counts
