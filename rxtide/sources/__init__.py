"""Readers and writers for landed inputs and result zones."""
