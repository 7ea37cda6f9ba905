"""Operators that prepare text, pages, chats and vectors as training data."""
