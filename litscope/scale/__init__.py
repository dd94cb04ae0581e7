"""Joins, rankings and intermediate tables that scale under heavy key skew."""
