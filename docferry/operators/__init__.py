"""Job stages and their supporting DataFrame and collection operations."""
