"""A Spark warehouse for academic records that builds a star schema and reports from transcripts."""

from gradehouse.functions.layout import NIM_LAYOUT, NRP_LAYOUT, Layout
from gradehouse.sources.snapshots import SnapshotStore
from gradehouse.warehouse import Warehouse

__all__ = ["NIM_LAYOUT", "NRP_LAYOUT", "Layout", "SnapshotStore", "Warehouse"]
