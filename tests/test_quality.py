"""Tests for the data quality report."""

import json

import numpy as np
import pytest

from pricewright.plans.quality import audit_catalog, profile_catalog
from tests.helpers import INF, NAN, read_csv_rows


@pytest.mark.parametrize(
    ("prices", "expected"),
    [
        (
            [1.0, 2.0, 3.0, 4.0, 100.0, NAN, INF],
            {"count": 5, "median": 3, "std": 43.617657, "skew": 2.232396},
        ),
        ([0.1, 0.1, 0.1], {"std": 0, "skew": 0}),
        ([1.0, 2.0], {"median": 1.5, "skew": None}),
        ([None], {"count": 0, "median": None, "mean": None, "std": None}),
    ],
)
def test_numeric_summary(spark, prices, expected):
    catalog_df = spark.createDataFrame(
        list(enumerate(prices)), "line_no int, price double"
    )
    summary = profile_catalog(catalog_df, spark.range(0))
    assert {name: summary[f"price_{name}"] for name in expected} == pytest.approx(
        expected
    )


def test_audit_writes_report_and_issue_lists(spark, tmp_path):
    listings = [
        (1, 1, "tea", "https://a.example/x.png", NAN),
        (2, 1, "tea", "https://a.example/x.png", None),
        (3, 1, "", "https://b.example/x.png/", 2.0),
        (4, 2, "coffee", "https://a.example/X.png", 4.0),
        (5, 3, None, None, 9.0),
    ]
    schema = "line_no int, sample_id int, catalog_content string, image_link string, price double"
    image_files_df = spark.createDataFrame(
        [("x.png",), ("x.png",), ("y.png",)], "file_name string"
    )
    report = audit_catalog(
        spark.createDataFrame(listings, schema), image_files_df, str(tmp_path)
    )

    assert json.loads((tmp_path / "report.json").read_text()) == report
    assert {
        name: value for name, value in report.items() if not name.startswith("price_")
    } == {
        "row_count": 5,
        "columns": ["sample_id", "catalog_content", "image_link", "price"],
        "missing_counts": {
            "sample_id": 0,
            "catalog_content": 1,
            "image_link": 1,
            "price": 2,
        },
        "duplicate_rows": 2,
        "duplicate_sample_id": 2,
        "catalog_len_min": 0,
        "catalog_len_median": 3,
        "local_image_count_walk": 3,
        "csv_image_unique_filenames": 2,
        "csv_rows_with_local_file": 3,
        "csv_rows_missing_local_file": 2,
    }
    assert sorted(
        row["image_file"] for row in read_csv_rows(tmp_path / "missing_links")
    ) == ["", "X.png"]
    assert read_csv_rows(tmp_path / "shared_files") == [
        {"image_file": "x.png", "n_rows": "3"}
    ]
