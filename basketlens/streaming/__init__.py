"""Running versions of the reports over log rows as they arrive."""
