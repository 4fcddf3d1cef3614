"""Jobs give what their plain SQL gives over the same tables."""

from __future__ import annotations

import pytest

from ledgerhawk.plans import evaluation as ev
from ledgerhawk.plans import evaluation_sql as ev_sql
from tests.conftest import duck
from tests.test_payments import frame_equal


def test_mcnemar_counts_and_p_value(spark, mid_dir):
    got = ev.mcnemar_test(spark, mid_dir).toPandas()
    frame_equal(got.drop(columns="p_value"), duck(ev_sql.MCNEMAR_COUNTS_SQL, mid_dir), ["b_count"])
    assert 0 <= got.p_value[0] <= 1
