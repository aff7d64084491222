"""Readers and writers for raw inputs, log directories, CDC feeds, warehouse tables and databases."""
