WITH sums AS (
    SELECT count(*) FILTER (debits > 0) AS debtors,
        coalesce(sum(COLUMNS(* EXCLUDE (client_key, share_over_90, place))), 0)::DECIMAL(28, 2)
    FROM aged_balance
)
SELECT (SELECT count(*) FROM open_item_aging) AS item_count, debtors, debits, credits, net, not_due, days_1_30,
    days_31_60,
    days_61_90, days_91_180, over_180, undated,
    if(debits = 0, 0, (days_91_180 + over_180) / debits)::DOUBLE AS share_over_90,
    coalesce((SELECT max(dso) FROM dso_countback WHERE basis = 'INVOICES'),
        (SELECT max(0) FROM sales_months WHERE basis = 'INVOICES')) AS dso,
    (SELECT count(*) FROM dunning_list) AS dunning_items,
    (SELECT coalesce(sum(amount), 0) FROM dunning_list)::DECIMAL(28, 2) AS dunning_amount
FROM sums
