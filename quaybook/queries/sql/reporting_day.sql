-- The day on which the ledger was extracted.
SELECT coalesce(max(run_date), DATE '2026-09-30') AS as_of FROM ledger_notes
