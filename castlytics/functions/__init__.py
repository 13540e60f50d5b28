"""Column helpers shared by the operators: money, ratios, calendar, statistics."""
