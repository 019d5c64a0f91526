"""Readers, sinks and warehouse loads."""
