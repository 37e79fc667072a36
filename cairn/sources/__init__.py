"""Reading the store's tables and the raw request log with declared schemas."""
