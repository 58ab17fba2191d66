"""Column profiling and dataset discovery on Spark.

Profile each table of a collection once, then answer questions about its
columns from the stored profiles: range searches, value searches, name
matching and collection overviews.  Every query is a lazy DataFrame.
"""

from column_atlas.atlas import Atlas
from column_atlas.schema import clean_name, kind_of, parse_ref

__all__ = ["Atlas", "clean_name", "kind_of", "parse_ref"]
