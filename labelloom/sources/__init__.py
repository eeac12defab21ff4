"""Readers and writers for input tables, CSV files, image directories, and the score and model stores."""
