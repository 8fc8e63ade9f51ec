"""I/O for input tables, CSV files, shared storage and transactional tables."""
