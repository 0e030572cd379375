"""Domain-agnostic DataFrame operators, all tolerant of key skew."""
