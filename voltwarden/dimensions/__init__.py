"""Conformed dimensions: vehicles, users, battery packs, charging piles, fault codes and regions."""
