"""Readers and writers for the service's listings and exports, and for the stored tables."""
