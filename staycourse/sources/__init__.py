"""Read inputs with their declared schemas, and write output tables and files."""
