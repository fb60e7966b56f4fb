-- Every vessel name as written, with its key.
WITH written AS (
    SELECT vessel FROM claim_tracker UNION SELECT vessel FROM ledger_notes
    UNION SELECT vessel FROM freight_invoices UNION SELECT vessel FROM port_calls UNION SELECT vessel FROM deliveries
)
SELECT vessel,
    regexp_replace(vessel, '$DEBRIS', '', 'g') AS spelling,
    coalesce(upper(spelling)
        .regexp_replace('(^|[^\pL\pN_])M/?V($|[^\pL\pN_])', '\1 \2', 'g')
        .regexp_replace('(^|[^\pL\pN_])M/?V($|[^\pL\pN_])', '\1 \2', 'g')
        .regexp_replace('[^A-Z0-9]+', ' ', 'g')
        .trim(), '') AS vessel_key
FROM written
