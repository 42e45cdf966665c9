"""Tests that compare each query with its reference SQL on the sample, edge-case and empty datasets."""

import pytest

from buysignal.sources.scratch import materialize
from tests.support import runs


def test_write_plan_operators_are_captured(spark, written_operators):
    written_operators.discard("Range")
    materialize(spark.range(1))
    assert "Range" in written_operators
