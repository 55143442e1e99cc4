"""Domain-agnostic DataFrame operators. Column names are supplied by the caller."""
