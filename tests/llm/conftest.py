import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from doortime.sources.scratch import StagedTable


@pytest.fixture
def native_only(monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Fail the test if any staged table's plan uses Python execution, a Cartesian product or a nested loop join."""
    plans, original_init = [], StagedTable.__init__

    def recording_init(table: StagedTable, rows: DataFrame, label: str) -> None:
        plans.append(rows._jdf.queryExecution().simpleString())
        original_init(table, rows, label)

    monkeypatch.setattr(StagedTable, "__init__", recording_init)
    yield
    assert plans and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "\n".join(plans)
    )
