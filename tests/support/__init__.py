"""Test helpers: input builders, naive reference implementations of the jobs, and result comparisons."""
