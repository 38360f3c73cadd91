"""Source file readers and warehouse table I/O."""
