"""End-to-end jobs, query functions over a folder of tables, and the CLI."""
