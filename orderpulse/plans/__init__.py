"""Job plans: named jobs over a table folder, and the full and incremental refresh."""
