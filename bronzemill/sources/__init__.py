"""Data sources: relational tables, document collections and their exports."""
