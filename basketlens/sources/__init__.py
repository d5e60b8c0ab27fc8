"""Table schemas, readers, writers and storage locations."""
