"""Column expressions shared by all jobs: safe parsing, calendar arithmetic and ratios."""
