"""Column expressions and table-level statistics shared by the jobs."""
