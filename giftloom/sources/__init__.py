"""Readers and writers for input tables, persisted state, file formats and the model store."""
