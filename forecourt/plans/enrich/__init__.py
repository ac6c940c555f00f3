"""Enrich prices with station details, coordinates and logos."""
