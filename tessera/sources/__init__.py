"""Sources (file, database and message readers) and sinks (table, file and database writers)."""
