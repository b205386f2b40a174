"""Reading named input tables with declared schemas, and storing stage results."""
from anchorage.sources.schemas import SCHEMAS
from anchorage.sources.store import TableStore
from anchorage.sources.tables import CatalogTables, Tables

__all__ = ["SCHEMAS", "CatalogTables", "TableStore", "Tables"]
