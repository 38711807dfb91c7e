"""Storage I/O for landing folders, the warehouse, exports and databases."""
