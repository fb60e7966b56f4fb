WITH wordings AS (
    SELECT claim_id, field, wording, min(row_id) AS first_row
    FROM (UNPIVOT (SELECT claim_id, t.* FROM claim_lines JOIN tidy_tracker t USING (row_id))
        ON vessel, claim_type, client, sales_region, delivery_mode INTO NAME field VALUE wording)
    WHERE wording <> ''
    GROUP BY ALL
), lists AS (
    SELECT claim_id,
        string_agg(wording, ' ; ' ORDER BY first_row) FILTER (field = 'vessel') AS vessels,
        string_agg(wording, ' ; ' ORDER BY first_row) FILTER (field = 'claim_type') AS claim_types,
        string_agg(wording, ' ; ' ORDER BY first_row) FILTER (field = 'client') AS client_names,
        string_agg(wording, ' ; ' ORDER BY first_row) FILTER (field = 'sales_region') AS regions,
        string_agg(wording, ' ; ' ORDER BY first_row) FILTER (field = 'delivery_mode') AS delivery_modes
    FROM wordings GROUP BY ALL
), numbers AS (
    SELECT claim_id, string_agg(cited_no, ' ; ' ORDER BY mention) AS cited_numbers FROM claim_citations GROUP BY ALL
), grouped AS (
    SELECT claim_id, vessel_key, bl_start, bl_end, type_key, count(*) AS line_count,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS claimed,
        CASE WHEN bool_or(line_status = 'NOT_STARTED') THEN 'NOT_STARTED' WHEN bool_or(line_status = 'PAID') THEN 'PAID'
            WHEN bool_or(line_status = 'PENDING') THEN 'PENDING' ELSE 'OTHER' END AS claim_status
    FROM claim_lines GROUP BY ALL
)
SELECT grouped.*, coalesce(vessels, '') AS vessels, coalesce(claim_types, '') AS claim_types,
    coalesce(client_names, '') AS client_names, coalesce(regions, '') AS regions,
    coalesce(delivery_modes, '') AS delivery_modes, coalesce(cited_numbers, '') AS cited_numbers,
    coalesce(nullif(regexp_extract(upper(delivery_modes), 'FOB|CFR|CIF|DPU|DAP|CPT'), ''), '?') AS incoterm
FROM grouped LEFT JOIN lists USING (claim_id) LEFT JOIN numbers USING (claim_id)
