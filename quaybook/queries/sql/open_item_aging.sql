SELECT row_id, client_key, amount, (DATE '2026-09-30' - doc_date)::INT AS age_days,
    (DATE '2026-09-30' - due_date)::INT AS overdue_days, overdue_bucket, if(amount > 0, 'DEBIT', 'CREDIT') AS side,
    (amount > 0 AND overdue_days > 30) IS TRUE AS to_dun
FROM open_items i
JOIN client_spellings c ON c.client IS NOT DISTINCT FROM i.client
LEFT JOIN overdue_buckets ON DATE '2026-09-30' - due_date BETWEEN low AND high
WHERE amount <> 0
