"""Jobs that measure alarm recurrence and repair effectiveness."""
