"""Jobs that part good rows from bad ones write both as tables. All rows are made up."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from candela.plans.candle_reports import candle_consistency_check
from candela.plans.json_reports import json_config_load
from candela.session import shared_dir


@pytest.fixture
def new_tables(spark):
    """Reads the one table with this label that the test has written."""
    top = Path(shared_dir(spark).removeprefix("file:")) / "candela"
    before = set(top.glob("*"))

    def read(label: str):
        (path,) = [p for p in set(top.glob(f"{label}-*")) - before if len(p.name) == len(label) + 13]
        return spark.read.parquet(str(path)).collect()
    return read


def test_configs_and_other_documents(spark, tmp_path, new_tables):
    config = {"symbol": "AAA", "enabled": True, "lookback_days": 7, "sink": {"table": "t", "batch": 5}}
    docs = [("a", json.dumps(config)), ("b", '{"symbol": 1}'), ("c", "[1] x"), ("d", " "), ("e", None), ("a", json.dumps(config))]
    spark.createDataFrame(docs, "doc_name string, content string").write.parquet(f"{tmp_path}/json_docs.parquet")
    got = json_config_load(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == 2 * [("a", "AAA", None, True, 7, "t", None, 5, [], None)]
    assert sorted(map(tuple, new_tables("config-quarantine"))) == [
        ("b", "object"), ("c", "invalid"), ("d", "empty"), ("e", "invalid")]
