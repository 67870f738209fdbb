"""The single relational steps against their reference SQL."""

import pytest

from driftwood.plans import steps, steps_sql
from tests.compare import assert_same, duck

NAMES = [n for n in dir(steps_sql) if n.endswith("_SQL") and hasattr(steps, n[: -len("_SQL")].lower())]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("const", NAMES)
def test_step_matches_reference_sql(spark, data_root, folder, const):
    name = const[: -len("_SQL")].lower()
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(steps, name)(spark, data_dir), duck(data_dir), getattr(steps_sql, const))
