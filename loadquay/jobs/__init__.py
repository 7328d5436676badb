"""Batch entry points. Each reads paths or tables, and writes tables or files."""
