"""Analyse revenue leakage across the claim lifecycle: payout, claim, billing and collection."""
