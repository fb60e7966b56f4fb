SELECT stage, count(claim_id) AS claims,
    coalesce(sum(if(stage IN ('TRACKED', 'NOT_BILLED'), claimed, billed)), 0)::DECIMAL(28, 2) AS amount
FROM unnest(['TRACKED', 'BILLED', 'SETTLED', 'PARTIAL', 'UNCOLLECTED', 'NOT_BILLED']) AS stages(stage)
LEFT JOIN claim_reconciliation ON stage IN ('TRACKED', billing_status) OR (stage = 'BILLED' AND doc_count > 0)
GROUP BY ALL
