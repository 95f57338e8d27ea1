"""Column expressions for dates, money, text and audit columns, using only Spark built-ins."""
