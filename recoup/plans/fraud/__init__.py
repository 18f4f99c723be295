"""Fraud analytics: how well scores, signals, staff and addresses predict chargebacks."""
