"""Job registry and execution order."""
