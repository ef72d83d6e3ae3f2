"""Query plan utilities for reliable jobs at scale: staging, size-aware joins and ranking."""
