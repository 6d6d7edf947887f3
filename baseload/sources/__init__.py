"""I/O for input tables, price files, stored tables and shared scratch space."""
