"""Column expressions shared by the jobs: cell rules, number text, keyed draws."""
