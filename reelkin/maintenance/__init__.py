"""Incremental maintenance of stored tables, applying each delivery without a full rebuild."""
