"""Column expressions: text-to-type parsers and naming rules for landed objects."""
