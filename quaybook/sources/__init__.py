"""Readers that detect the layout of tables, CSV exports and workbooks and convert them to canonical schemas."""
