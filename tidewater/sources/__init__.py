"""Readers: landed product documents, CSV text held in landed-file tables, and folder/catalog sources."""
