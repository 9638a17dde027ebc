"""Column expressions that parse a table cell or HTML page into a typed value."""
