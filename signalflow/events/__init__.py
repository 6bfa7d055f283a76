"""Conditions, routing and field transformations for nested log events."""
