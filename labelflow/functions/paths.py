"""File-path expressions for image trees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LANDMARK_ROOT = "file:/data/landmarks"
PETS_ROOT = "file:/data/pets"


def sharded_path(id_col, root: str = LANDMARK_ROOT, mode: str = "train", ext: str = ".jpg") -> Column:
    """``<root>/<mode>/<c1>/<c2>/<c3>/<id><ext>`` from the first three characters
    of the id, taken as they are (no trimming or case change)."""
    i = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.concat(
        F.lit(f"{root}/{mode}/"),
        F.substring(i, 1, 1), F.lit("/"),
        F.substring(i, 2, 1), F.lit("/"),
        F.substring(i, 3, 1), F.lit("/"),
        i, F.lit(ext),
    )


def image_tree(path_col, other=None) -> Column:
    """'landmarks' or 'pets' by the path's root, else ``other``."""
    p = F.col(path_col) if isinstance(path_col, str) else path_col
    return (
        F.when(p.startswith(f"{LANDMARK_ROOT}/"), F.lit("landmarks"))
        .when(p.startswith(f"{PETS_ROOT}/"), F.lit("pets"))
        .otherwise(F.lit(other).cast("string"))
    )
