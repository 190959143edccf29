"""Column expressions: rating scales, genre lists, titles, dates, seeded sampling and CSV fields."""
