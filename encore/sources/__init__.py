"""Reading landed tables and raw JSON files; the warehouse of written tables."""
