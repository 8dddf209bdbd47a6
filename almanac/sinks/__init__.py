"""Writers: derived tables, mirrored objects and manifest versions."""
