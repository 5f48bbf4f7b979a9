"""Domain-independent storage layer: file system access, scratch space and tables."""
