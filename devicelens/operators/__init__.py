"""Relational building blocks over device, event and app tables."""
