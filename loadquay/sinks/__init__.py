"""Writers for warehouse tables and sharded text files."""
