SELECT row_id, p.invoice_no, amount, paid, balance, last_paid FROM invoice_payments p JOIN invoices USING (row_id)
