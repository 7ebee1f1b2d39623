"""Column expressions for line arithmetic, seeded random numbers and CSV parsing."""
