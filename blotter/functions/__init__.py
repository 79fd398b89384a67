"""Column functions: time parsing, parts of day, splits and labels."""
