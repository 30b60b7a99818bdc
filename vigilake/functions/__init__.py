"""Column expressions for ages, codes, dates, free text and CSV fields."""
