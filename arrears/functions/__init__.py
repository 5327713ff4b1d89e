"""Column expressions: cleaning, phone rules, dates, labels and ladders."""
