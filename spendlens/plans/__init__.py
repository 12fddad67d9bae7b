"""Jobs and reports composed from the operators, plus ready-to-run queries."""
