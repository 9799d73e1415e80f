"""Whole-run plans: every analysis over one source and period."""
