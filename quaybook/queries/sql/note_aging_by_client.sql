SELECT client_key,
    sum(if(overdue_bucket = 'NOT_DUE', d.open_amount, 0))::DECIMAL(28, 2) AS not_due,
    sum(if(overdue_bucket = '1-30', d.open_amount, 0))::DECIMAL(28, 2) AS days_1_30,
    sum(if(overdue_bucket = '31-60', d.open_amount, 0))::DECIMAL(28, 2) AS days_31_60,
    sum(if(overdue_bucket = '61-90', d.open_amount, 0))::DECIMAL(28, 2) AS days_61_90,
    sum(if(overdue_bucket = '91-180', d.open_amount, 0))::DECIMAL(28, 2) AS days_91_180,
    sum(if(overdue_bucket = 'OVER_180', d.open_amount, 0))::DECIMAL(28, 2) AS over_180,
    sum(d.open_amount)::DECIMAL(28, 2) AS total,
    row_number() OVER (ORDER BY sum(d.open_amount) DESC, client_key) AS place
FROM document_delays d JOIN ledger_preparation USING (row_id)
WHERE claim_id IS NOT NULL AND overdue_bucket IS NOT NULL GROUP BY client_key
