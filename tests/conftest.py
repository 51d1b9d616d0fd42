"""Shared fixtures: one local Spark session and helpers to lay out small source folders."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from paylens.session import build_session

    session = build_session("local[4]", shuffle_partitions=4, app_name="paylens-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def sources_dir(spark, tmp_path):
    """Returns ``write(tables) -> folder``: writes literal rows as source exports."""
    from paylens.sources.tables import SCHEMAS

    def write(tables: dict[str, list[dict]]) -> str:
        folder = tmp_path / "landing"
        for name, schema in SCHEMAS.items():
            rows = tables.get(name, [])
            full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
            spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite") \
                .parquet(str(folder / f"{name}.parquet"))
        return str(folder)

    return write
