"""Readers that turn raw exports and landed payloads into the five fixed tables."""
