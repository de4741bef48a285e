"""Checkpointed ingestion of change streams into keyed tables."""

__all__ = [
]
