"""The data model: staging, marts, and the deduplicated tables used by downstream analyses."""
