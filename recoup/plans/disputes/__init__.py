"""Chargeback reporting: current status, cost and development over time."""
