"""Column expressions: time conversion, candle widths and JSON value checks."""
