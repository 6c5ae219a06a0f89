"""Shared operator utilities: task setup, array kernels, word tokenization and grouping."""
