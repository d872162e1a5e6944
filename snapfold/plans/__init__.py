"""Load jobs (star, type 2, type 3) and the reports built on their tables."""
