"""Column expressions: text cleaning, strict number and date parsing, CSV fields, JSON values."""
