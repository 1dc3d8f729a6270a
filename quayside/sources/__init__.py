"""Readers and writers: landing tables, CSV text held as lines, CSV folders."""
