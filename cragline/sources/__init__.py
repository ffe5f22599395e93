"""Reading and writing exports and clean tables."""

from cragline.sources.exports import read_export, read_exports

__all__ = ["read_export", "read_exports"]
