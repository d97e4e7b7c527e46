"""Readers that turn raw dumps, catalogues and text files into typed DataFrames."""
