"""Held-out tests of the model, with few rounds to keep them short."""

import json
import math
import threading
from pathlib import Path

import numpy as np
import pytest

from tripcast.operators.boosting import column_mask


@pytest.fixture(scope="module")
def smallest(data_root):
    return f"{data_root}/sf0.001"


def test_column_draw_is_stable_and_has_the_asked_share():
    draws = [column_mask(40, r, c, 7, 0.5) for r in range(5) for c in range(3)]
    assert {int(d.sum()) for d in draws} == {20}
    assert len({d.tobytes() for d in draws}) == len(draws)
    assert np.array_equal(draws[0], column_mask(40, 0, 0, 7, 0.5))
    assert column_mask(3, 0, 0, 7, 0.01).sum() == 1


class Begun(Exception):
    """Ends a job as soon as its models are being trained."""
