"""Readers and writers for the landing folder, the topics, and the raw and cleansed zones."""
