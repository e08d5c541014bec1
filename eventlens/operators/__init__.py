"""Relational building blocks the analytics jobs are made of."""
