"""Data I/O: schema definitions, readers, feed decoders and table storage."""
