"""Preparation of training text: quality, near copies, repeats, benchmark leaks, token files."""
