"""Jobs that process training run logs."""
