"""Column expressions shared by the jobs: calendar arithmetic and value formatting."""
