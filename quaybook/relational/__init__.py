"""Generic DataFrame transformations used to implement the business rules."""
