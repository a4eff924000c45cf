"""Column expressions: classification, pricing and CSV field typing."""
