"""Candy segmentation: PCA and k-means clustering of taste poll data."""
