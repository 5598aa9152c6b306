"""Readers and writers of the raw, processed and gold layers."""
