"""Readers, declared schemas, table registration and stored views."""
