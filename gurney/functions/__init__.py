"""Column expressions for parsing staged text, date arithmetic and the report layout."""
