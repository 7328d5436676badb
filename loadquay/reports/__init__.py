"""Read-only analyses of landed files and warehouse tables. They take and return DataFrames."""
