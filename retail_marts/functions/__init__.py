"""Column expressions shared by the reports: exact money, dates and names."""
