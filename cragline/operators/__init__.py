"""Reusable DataFrame building blocks."""

from cragline.operators.ids import assign_ids
from cragline.operators.first import first_by, first_row_per_key
from cragline.operators.segments import segment_averages

__all__ = ["assign_ids", "first_by", "first_row_per_key", "segment_averages"]
