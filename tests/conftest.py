"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and
``odd`` (a small copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from terracluster.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", shuffle_partitions=4, extra={
        "spark.checkpoint.dir": work, "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setCheckpointDir(work)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def _norm(v):
    if v is None:
        return ("0",)
    if isinstance(v, float):
        return ("f", round(v, 9) if math.isfinite(v) else str(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("r", tuple(_norm(x) for x in v))
    return ("v", v)


def _close(a, b, tol=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def same_rows(left, right, tol=1e-9) -> tuple[bool, str]:
    """Compare two lists of row tuples as multisets, doubles within ``tol``."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    key = lambda r: tuple(_norm(x) for x in r)
    ls, rs = sorted(left, key=key), sorted(right, key=key)
    for a, b in zip(ls, rs):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            return False, f"first difference: {a} vs {b}"
    return True, ""
