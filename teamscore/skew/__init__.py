"""Skew-resistant joins, rankings and running totals for data with hot keys."""
