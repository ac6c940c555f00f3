"""Idempotent loads that update tables persisted between runs."""
