"""The staging layer: validate source files, load each exactly once, and verify the load."""
