"""Core tables and marts, defined as DataFrame transformations."""
