"""Job configuration, validation and sequential stage execution."""
