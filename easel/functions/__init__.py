"""Column expressions: episode codes, title casing and flag arithmetic."""
