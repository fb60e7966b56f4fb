SELECT imo, count(DISTINCT spelling) AS name_count,
    string_agg(DISTINCT spelling, ' | ' ORDER BY spelling) AS vessel_names
FROM ledger_ships WHERE imo IS NOT NULL GROUP BY ALL HAVING name_count > 1
