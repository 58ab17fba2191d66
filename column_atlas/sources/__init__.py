"""Sources and sinks: table files, CSV extracts and the profile store."""

from column_atlas.sources.files import read_csv, read_table
from column_atlas.sources.store import ProfileStore, StoredProfile

__all__ = ["ProfileStore", "StoredProfile", "read_csv", "read_table"]
