"""Readers and writers for CSV exports, the paginated API, the data lake and the warehouses."""
