"""Readers and writers for input tables, chart pages, CSV files, vector files and restartable stores."""
