"""Tests for publishing to Parquet directories and an in-process database."""

import pytest

from staycast.domain import KEY
from staycast.plans import kpis, registry
from staycast.sources.serving_store import (
    FolderStore,
    configured_database,
)
from tests.support import read_csv_folder


@pytest.fixture(params=["folder", "database"])
def store(request, spark, tmp_path):
    if request.param == "folder":
        return FolderStore(spark, str(tmp_path))
    return configured_database(spark)


@pytest.fixture
def people(table):
    return lambda *rows: table(f"{KEY} bigint, age int", rows)


def test_kpi_exports_are_complete_and_sorted(spark, small_dir, tmp_path):
    kpis.dashboard_kpi_export(spark, small_dir, str(tmp_path))
    (overview,) = read_csv_folder(tmp_path / "kpi_overview")
    assert list(overview) == ["rows", "attrition_positive", "attrition_rate"]
    for name in (*kpis.CATEGORY_TABLES, *kpis.BAND_TABLES):
        records = read_csv_folder(tmp_path / f"attrition_by_{name}")
        assert list(records[0]) == ["segment", "n", "attrition_rate"]
        assert sum(int(record["n"]) for record in records) == int(overview["rows"])
        sort_by_label = name in kpis.BAND_TABLES
        sort_keys = [
            r["segment"] if sort_by_label else -float(r["attrition_rate"])
            for r in records
        ]
        assert sort_keys == sorted(sort_keys)
