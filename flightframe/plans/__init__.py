"""Job entry points: each reads the tables at a path and runs one query or job."""
