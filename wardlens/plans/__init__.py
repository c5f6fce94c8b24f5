"""Semantic layer over the discharge star: named dimensions, metrics and filters."""

from wardlens.plans.model import (
    DIMENSIONS,
    METRICS,
    Between,
    Contains,
    Dimension,
    Metric,
    StarModel,
    cube_query,
    star_model,
)

__all__ = [
    "DIMENSIONS",
    "METRICS",
    "Between",
    "Contains",
    "Dimension",
    "Metric",
    "StarModel",
    "cube_query",
    "star_model",
]
