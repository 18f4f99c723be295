"""Shared test data builders, assertion helpers and instrumentation."""
