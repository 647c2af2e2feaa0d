"""Whole-run plans that chain the operators."""
