"""Shared test data builders and comparison helpers. All requests and payloads are synthetic."""
