"""Column-level building blocks: message decoding, typing, encoding and ids."""
