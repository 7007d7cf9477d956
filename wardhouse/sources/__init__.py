"""Data sources and storage: landed files, raw tables and the table store."""
