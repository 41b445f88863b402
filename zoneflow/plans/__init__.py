"""Batch jobs that move data from one stage of the lake to the next."""
