WITH RECURSIVE sightings AS (SELECT DISTINCT vessel_key, imo FROM ledger_ships WHERE vessel_key <> ''),
reachable(vessel_key, other) AS (
    SELECT vessel_key, vessel_key FROM sightings
    UNION
    SELECT r.vessel_key, b.vessel_key FROM reachable r JOIN sightings a ON a.vessel_key = r.other
        JOIN sightings b ON b.imo = a.imo
), members AS (SELECT vessel_key, min(other) AS ship_key FROM reachable GROUP BY ALL),
ships AS (
    SELECT ship_key, count(DISTINCT vessel_key) AS name_count, count(DISTINCT imo) AS imo_count, count(*) AS doc_count
    FROM members JOIN ledger_ships USING (vessel_key) GROUP BY ALL
)
SELECT vessel_key, ships.* FROM members JOIN ships USING (ship_key)
