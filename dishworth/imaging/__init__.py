"""The per-picture helpers that tasks call: sizes, pixels and resizing."""
