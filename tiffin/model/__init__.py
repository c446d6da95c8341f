"""Schema definitions for source files and warehouse tables."""
