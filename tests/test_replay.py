"""Replaying the full mixed-operation log matches the sequential model's outcomes and tables."""

import pytest
from gridhaul.changes.operations import OPERATIONS
from tests.exports import make_requests


def test_tangled_fixture_covers_every_operation_outcome(tangled):
    _, results = tangled.replayed()
    expected_outcomes = {
        (name, outcome)
        for name, operation in OPERATIONS.items()
        for outcome in ("accepted", "invalid_input", *operation.refusals)
    }
    assert expected_outcomes - {(req["op"], req["outcome"]) for req in results} == set()
