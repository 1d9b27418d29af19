"""Column expressions for money, time and JSON. All are independent of the session time zone."""
