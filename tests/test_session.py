"""Folders that jobs write to."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from farebox.session import output_root


@pytest.mark.parametrize("settings, root", [
    ({"spark.sql.warehouse.dir": "file:/shared/spark-warehouse"}, "file:/shared/spark-warehouse"),
    ({"spark.sql.warehouse.dir": "/shared/spark-warehouse/"}, "/shared/spark-warehouse"),
    ({"spark.sql.warehouse.dir": "/shared/spark-warehouse", "farebox.output.dir": "s3a://bucket/out"}, "s3a://bucket/out"),
])
def test_jobs_on_a_cluster_publish_in_its_warehouse_whatever_its_name(settings, root):
    cluster = SimpleNamespace(sparkContext=SimpleNamespace(master="spark://host:7077"),
                              conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)))
    assert output_root(cluster) == root
