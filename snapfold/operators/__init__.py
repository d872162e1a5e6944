"""Generic DataFrame operators: flattening, checks, key resolution and SCD merges."""
