"""Incremental and streaming maintenance of current lines, sales and ledgers."""
