"""Column-level helpers: typing of spreadsheet cell text and display formatting."""
