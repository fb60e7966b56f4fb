"""Reconcile manually maintained claim trackers with the ledger's debit and credit notes."""
