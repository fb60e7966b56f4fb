SELECT * FROM claim_reconciliation
