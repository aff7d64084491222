"""Analyses built on the fact tables: trips, episodes, locations, components and data quality."""
