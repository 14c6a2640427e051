"""Prediction, estimation and planning models built from delivery history."""
