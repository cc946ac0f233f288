"""Column expressions: blanks, amounts, dates, number formats, labels and records."""
