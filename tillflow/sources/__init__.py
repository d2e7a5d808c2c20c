"""Readers and writers: topic messages, catalogue, commit log and the stored tables."""
