"""Row-level column expressions: each takes columns and returns a column, independently of other rows."""
