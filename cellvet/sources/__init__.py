"""Sources: cell exports, campaign documents and the catalog that maps locations to tables."""

from cellvet.sources.cells import (
    CAMPAIGN_DOCS_SCHEMA,
    CELL_SCHEMA,
    default_catalog,
    Catalog,
    read_campaign_docs,
    read_campaign_tree,
    read_cells,
    read_table,
    scan_location,
)

__all__ = [
    "CAMPAIGN_DOCS_SCHEMA",
    "CELL_SCHEMA",
    "default_catalog",
    "Catalog",
    "read_campaign_docs",
    "read_campaign_tree",
    "read_cells",
    "read_table",
    "scan_location",
]
