"""Lazy DataFrame operators of the trip pipeline."""
