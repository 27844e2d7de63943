from itertools import product
from math import comb
from statistics import NormalDist

import numpy as np
import pytest

from loanmart.llm.shrinkage import beta_quantile


@pytest.mark.parametrize("share", [0.01, 0.05, 0.5, 0.9])
def test_beta_quantile_matches_binomial_sum_for_integer_shapes(share):
    shapes = list(product([1, 2, 5, 40, 300], repeat=2))
    for (a, b), x in zip(
        shapes, beta_quantile(*np.array(shapes, float).T, share), strict=True
    ):
        trials = a + b - 1
        cdf = sum(
            comb(trials, k) * x**k * (1 - x) ** (trials - k)
            for k in range(a, trials + 1)
        )
        assert cdf == pytest.approx(share, abs=2e-4)


def test_beta_quantile_matches_closed_form_for_skewed_shapes():
    shapes = np.array([1e-9, 1e-3, 0.02, 0.3, 1.7, 1e4, 1e10])
    ones = np.ones(len(shapes))
    assert beta_quantile(shapes, ones, 0.05) == pytest.approx(
        0.05 ** (1 / shapes), abs=1e-3
    )
    assert beta_quantile(ones, shapes, 0.05) == pytest.approx(
        1 - 0.95 ** (1 / shapes), abs=1e-3
    )


def test_beta_quantile_matches_normal_approximation_for_large_samples():
    expected = NormalDist(0.3, (0.3 * 0.7 / 1e9) ** 0.5).inv_cdf(0.05)
    actual = beta_quantile(np.array([3e8]), np.array([7e8]), 0.05)
    assert actual == pytest.approx([expected], abs=1e-7)
