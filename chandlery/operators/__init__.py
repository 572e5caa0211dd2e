"""Reusable, skew-resistant DataFrame transformations that avoid processing a hot key in a single task."""
