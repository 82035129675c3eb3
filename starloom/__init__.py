"""Starloom builds, maintains, validates and reports on a star schema from flat sales exports using Spark."""

from starloom.deliveries.exports import load_exports
from starloom.errors import ModelError, SourceError, WarehouseError
from starloom.maintenance.loads import extend_dimension, load_feed_inserts
from starloom.plans.model import Calendar, Dimension, Link, StarModel
from starloom.retail.model import SALES_STAR
from starloom.session import open_session
from starloom.sources.warehouse import Warehouse, open_warehouse

__all__ = [
    "SALES_STAR",
    "Calendar",
    "Dimension",
    "Link",
    "ModelError",
    "SourceError",
    "StarModel",
    "Warehouse",
    "WarehouseError",
    "extend_dimension",
    "load_exports",
    "load_feed_inserts",
    "open_session",
    "open_warehouse",
]
