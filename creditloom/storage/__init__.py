"""Storage for warehouse tables and intermediate results."""
