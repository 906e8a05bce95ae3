"""Read, validate and write tables, raw text files, reports and persisted state."""
