"""Business rules, implemented as transformations from conformed input tables to result tables."""
