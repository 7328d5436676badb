"""Readers for landed files, warehouse tables and the schema registry."""
