"""Column expressions: guarded ratios, weighted means and display formats."""
