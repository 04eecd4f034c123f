"""Column expressions and small parsers that the operators share. Nothing here starts a job."""
