"""Column expressions shared by the jobs: run dates and date parts, tokens and text keys."""
