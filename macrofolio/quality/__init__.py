"""Source audits and reports on data dropped or distorted during cleaning."""
