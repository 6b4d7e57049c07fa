"""Column-level building blocks: text, numbers, dates and exact money."""
