SELECT client_key,
    sum(if(overdue_bucket = 'NOT_DUE', debit, 0))::DECIMAL(28, 2) AS not_due,
    sum(if(overdue_bucket = '1-30', debit, 0))::DECIMAL(28, 2) AS days_1_30,
    sum(if(overdue_bucket = '31-60', debit, 0))::DECIMAL(28, 2) AS days_31_60,
    sum(if(overdue_bucket = '61-90', debit, 0))::DECIMAL(28, 2) AS days_61_90,
    sum(if(overdue_bucket = '91-180', debit, 0))::DECIMAL(28, 2) AS days_91_180,
    sum(if(overdue_bucket = 'OVER_180', debit, 0))::DECIMAL(28, 2) AS over_180,
    sum(if(overdue_bucket IS NULL, debit, 0))::DECIMAL(28, 2) AS undated,
    sum(debit)::DECIMAL(28, 2) AS debits, sum(amount - debit)::DECIMAL(28, 2) AS credits,
    sum(amount)::DECIMAL(28, 2) AS net,
    if(debits = 0, 0, (days_91_180 + over_180) / debits)::DOUBLE AS share_over_90,
    row_number() OVER (ORDER BY sum(amount) DESC, client_key) AS place
FROM (SELECT *, greatest(amount, 0) AS debit FROM open_item_aging) GROUP BY client_key
