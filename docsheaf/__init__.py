"""Load, search, reshape and merge collections of JSON documents on Spark."""

from docsheaf.operators.routing import Route
from docsheaf.operators.scripts import Script
from docsheaf.operators.search import SearchFields
from docsheaf.plans.saving import save
from docsheaf.plans.sql import SqlTables
from docsheaf.plans.write_options import WriteOptions
from docsheaf.resources import Resource
from docsheaf.runtime import build_session
from docsheaf.sources.store import Store
from docsheaf.streaming.sinks import StoreSink

__all__ = [
    "Resource",
    "Route",
    "Script",
    "SearchFields",
    "SqlTables",
    "Store",
    "StoreSink",
    "WriteOptions",
    "build_session",
    "save",
]
