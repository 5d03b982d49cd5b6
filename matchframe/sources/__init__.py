"""Reading and writing tables: the catalog, CSV sheets, snapshots and exports."""

from matchframe.sources.catalog import Catalog, catalog

__all__ = ["Catalog", "catalog"]
