"""Readers and writers of the service's tables, files and topics."""
