"""Cluster model fitting, point assignment and evaluation."""
