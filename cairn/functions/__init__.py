"""Column expressions shared by the jobs: typed JSON access, dates, text matching."""
