"""Relational operators over raw and curated events, trips and texts."""
