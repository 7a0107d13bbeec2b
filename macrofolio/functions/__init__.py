"""Column expressions for parsing raw text and computing economic metrics."""
