"""Readers and writers for the filing tables and panel exports."""
