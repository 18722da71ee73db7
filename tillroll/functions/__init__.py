"""Column expressions that apply business rules to ticket fields."""
