"""Where jobs may write when no shared folder is named."""

from __future__ import annotations

import pytest

from tablewright.workspace import fallback_dir


def test_warehouse_stands_in_only_where_all_machines_see_it():
    assert fallback_dir("local[8]", "file:/home/me/warehouse") == "file:/home/me/warehouse"
    assert fallback_dir("yarn", "hdfs://names/warehouse") == "hdfs://names/warehouse"
    for folder in ("file:/home/me/warehouse", "/home/me/warehouse"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            fallback_dir("yarn", folder)
