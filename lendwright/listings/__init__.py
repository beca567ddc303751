"""Common queries built from a few DataFrame calls, also usable as templates for your own."""
