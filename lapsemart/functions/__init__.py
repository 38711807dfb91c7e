"""Column expressions built from Spark functions: text, money, dates and delimited lines."""
