"""Column expressions: variant access, money, dates, durations and casts."""
