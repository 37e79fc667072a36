"""DataFrame → DataFrame operators of the store, one module per concern."""
