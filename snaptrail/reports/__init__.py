"""Analyses of an open-data catalog's history. A *portal* is a value of the column `domain`."""
