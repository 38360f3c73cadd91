"""Spark jobs that turn wide household-survey exports into a star schema and a reporting mart."""

from surveystar.plans.incremental import replace_year
from surveystar.plans.repair import repair
from surveystar.sources.warehouse import CatalogWarehouse, FileWarehouse, Warehouse

__version__ = "0.1.0"

__all__ = [
    "CatalogWarehouse",
    "FileWarehouse",
    "Warehouse",
    "repair",
    "replace_year",
]
