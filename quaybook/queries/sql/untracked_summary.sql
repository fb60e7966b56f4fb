SELECT CASE WHEN grouping(doc_type) = 0 THEN 'DOC_TYPE' WHEN grouping(regions) = 0 THEN 'REGIONS' ELSE 'TOTAL' END
    AS dimension,
    concat(doc_type, regions) AS group_value, count(*) AS voyages, coalesce(sum(doc_count), 0)::BIGINT AS doc_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount, coalesce(sum(open_amount), 0)::DECIMAL(28, 2) AS open_amount
FROM untracked_documents GROUP BY GROUPING SETS (doc_type, regions, ())
