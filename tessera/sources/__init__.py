"""Readers that turn raw tables into typed, validated rows."""
