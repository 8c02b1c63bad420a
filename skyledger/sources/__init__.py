"""Read source files and restore files from archived lines."""
