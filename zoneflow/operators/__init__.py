"""Reusable DataFrame transformations shared by the batch, streaming and analytics jobs."""
