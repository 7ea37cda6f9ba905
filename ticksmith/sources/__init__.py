"""Readers and writers: captured topics, quote responses, the tick store and spans."""
