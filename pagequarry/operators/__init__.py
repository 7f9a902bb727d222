"""Reusable DataFrame-to-DataFrame transformations, independent of where their inputs and outputs are stored."""
