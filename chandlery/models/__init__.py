"""Derived table definitions, expressed as DataFrame transformations. Persistence is handled by `plans`."""
