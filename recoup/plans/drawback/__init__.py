"""Duty drawback: reclaim the import duty on goods that were later exported.

A *pull* is a pipeline run for one export quarter. It selects eligible exports, matches them to
import entries to build candidate claims, loads those into the *ledger*, and copies the valid ones
to the *claim file* sent to the customs broker.
"""
