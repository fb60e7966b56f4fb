WITH sums AS (
    SELECT
        CASE WHEN grouping(bl_year) = 0 THEN 'BL_YEAR' WHEN grouping(claim_types) = 0 THEN 'CLAIM_TYPES'
            WHEN grouping(type_key) = 0 THEN 'TYPE_KEY' WHEN grouping(billing_status) = 0 THEN 'BILLING_STATUS'
            WHEN grouping(claim_status) = 0 THEN 'CLAIM_STATUS' WHEN grouping(match_method) = 0 THEN 'MATCH_METHOD'
            WHEN grouping(regions) = 0 THEN 'REGIONS' WHEN grouping(incoterm) = 0 THEN 'INCOTERM' ELSE 'TOTAL' END
                AS dimension,
        concat(bl_year, claim_types, type_key, billing_status, claim_status, match_method, regions, incoterm)
            AS group_value,
        count(*) AS claims, count(*) FILTER (doc_count = 0) AS unbilled_claims,
        coalesce(sum(claimed), 0)::DECIMAL(28, 2) AS claimed, coalesce(sum(billed), 0)::DECIMAL(28, 2) AS billed,
        coalesce(sum(collected), 0)::DECIMAL(28, 2) AS collected,
        coalesce(sum(open_amount), 0)::DECIMAL(28, 2) AS open_amount,
        coalesce(sum(claimed) FILTER (doc_count = 0), 0)::DECIMAL(28, 2) AS unbilled_amount
    FROM (SELECT *, year(bl_start) AS bl_year FROM claim_facts)
    GROUP BY GROUPING SETS (bl_year, claim_types, type_key, billing_status, claim_status, match_method, regions,
        incoterm, ())
)
SELECT *, if(claimed = 0, 0, billed / claimed)::DOUBLE AS billing_rate,
    if(billed = 0, 0, abs(collected) / billed)::DOUBLE AS collection_rate
FROM sums
