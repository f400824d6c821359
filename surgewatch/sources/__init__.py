"""Read events, rules and controls from tables, databases, the message bus and JSON files."""
