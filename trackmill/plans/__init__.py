"""Catalogue transformations and analyses. Functions take DataFrames and do not publish any output."""
