SELECT row_id, client_key, row_number() OVER (PARTITION BY client_key ORDER BY overdue_days DESC, row_id) AS place,
    doc_no, due_date, a.amount, overdue_days, overdue_bucket
FROM open_item_aging a JOIN open_items USING (row_id) WHERE to_dun
