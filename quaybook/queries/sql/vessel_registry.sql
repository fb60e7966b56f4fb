WITH tracked AS (
    SELECT m.vessel_key, count(*) AS line_count, count(DISTINCT spelling) AS spelling_count,
        string_agg(DISTINCT spelling, ' | ' ORDER BY spelling) AS spellings
    FROM tracker_merge m JOIN claim_tracker USING (row_id) JOIN vessel_names USING (vessel) GROUP BY ALL
), booked AS (
    SELECT vessel_key, count(*) AS notes, string_agg(DISTINCT spelling, ' | ' ORDER BY spelling) AS ships,
        string_agg(DISTINCT imo, ' | ' ORDER BY imo) AS hulls
    FROM ledger_ships GROUP BY ALL
)
SELECT tracked.*, coalesce(notes, 0) AS doc_count, coalesce(ships, '') AS ledger_names, coalesce(hulls, '') AS imos,
    CASE WHEN spelling_count > 1 THEN 'SEVERAL_SPELLINGS' WHEN doc_count = 0 THEN 'NOT_IN_LEDGER' END AS alert
FROM tracked LEFT JOIN booked USING (vessel_key)
