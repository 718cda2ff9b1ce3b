"""Column expressions: seeded draws, text cleaning, paths and word lists."""
