"""Each operation, run in isolation, matches the sequential model's receipts and tables."""

import pytest

from gridhaul.changes.operations import OPERATIONS
from gridhaul.plans import single_ops
from gridhaul.sources.store import VersionedStore
from tests.exports import assert_rows, assert_tables


@pytest.mark.parametrize("op", OPERATIONS)
def test_matches_sequential_model(spark, export, output, op):
    model, results = export.replayed([op])
    receipts = getattr(single_ops, op)(spark, export.folder, output)
    assert_rows(
        receipts,
        [
            {"seq": req["seq"], "outcome": req["outcome"], **req["receipt"]}
            for req in results
        ],
    )
    assert_tables(VersionedStore(spark, output).tables(), model, OPERATIONS[op].writes)
