"""Every building block run over a whole table, compared with its reference SQL."""

import re

import pytest

from reelstats.plans import blocks
from tests.oracle import assert_same

NAMES = [n for n in re.findall(r"^def run_(\w+)\(", open(blocks.__file__).read(), re.M)
         if hasattr(blocks, f"{n.upper()}_SQL")]


def test_every_block_has_reference_sql():
    assert len(NAMES) == len(re.findall(r"^def run_", open(blocks.__file__).read(), re.M))


@pytest.mark.parametrize("name", NAMES)
def test_block_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(blocks, f"run_{name}")(spark, odd), getattr(blocks, f"{name.upper()}_SQL"), odd) >= 0
