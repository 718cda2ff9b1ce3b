"""Every job that has reference SQL beside it returns the same rows as DuckDB
running that SQL over the same tables."""

import importlib
import os

import pytest

from oracle import assert_same, data_root

MODULES = [
    "landmarks", "profiles", "evaluation", "reviews", "sequences", "shuffles",
    "images", "embeddings", "streams",
]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(f"labelflow.plans.{name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_reference_sql(spark, job, sql, scale):
    data_dir = os.path.join(data_root(), scale)
    assert_same(job(spark, data_dir), data_dir, sql)
