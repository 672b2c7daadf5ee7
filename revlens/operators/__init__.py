"""Distributed building blocks reused by the analyses."""
