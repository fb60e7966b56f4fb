WITH voyages AS (SELECT any_value(freight_paid) AS paid FROM leakage_facts GROUP BY vessel_key, bl_start)
SELECT (SELECT coalesce(sum(paid), 0) FROM voyages)::DECIMAL(28, 2) AS freight_paid,
    coalesce(sum(claimed), 0)::DECIMAL(28, 2) AS claimed, coalesce(sum(billed), 0)::DECIMAL(28, 2) AS billed,
    coalesce(sum(collected), 0)::DECIMAL(28, 2) AS collected,
    coalesce(sum(open_amount), 0)::DECIMAL(28, 2) AS open_amount,
    (SELECT count(paid) FROM voyages) AS freight_voyages, count(*) AS claims,
    count(*) FILTER (doc_count > 0) AS billed_claims,
    count(*) FILTER (open_amount > 1) AS open_claims, count(*) FILTER (has_surplus) AS surplus_claims,
    count(*) FILTER (is_stale) AS stale_claims,
    (SELECT count(*) FROM claim_timeline WHERE overdue_days > 90) AS late_claims,
    coalesce(sum(billed) / nullif(sum(claimed), 0), 0)::DOUBLE AS billing_rate,
    coalesce(sum(collected) / nullif(sum(billed), 0), 0)::DOUBLE AS collection_rate,
    (SELECT count(*) FROM integrity_controls WHERE NOT passed) AS failed_controls
FROM leakage_facts
