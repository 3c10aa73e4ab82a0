import math

import pytest

from statframe.operators.distributions import normal_two_sided, student_t_two_sided

TS = [0.0, 1e-6, 0.3, 1.0, 2.5, 9.0, 37.0]


def exact_even(t, df):
    """Closed form for an even number of degrees of freedom, in a form without cancellation for df 2 and 4."""
    s = t / math.sqrt(df + t * t)
    if df == 2:
        return (1 - s * s) / (1 + s)
    return (1 - s) ** 2 * (2 + s) / 2  # df 4


@pytest.mark.parametrize("t", TS)
def test_closed_forms(t):
    cauchy = 2 / math.pi * math.atan2(1, t)
    assert student_t_two_sided(t, 1) == pytest.approx(cauchy, rel=1e-10)
    assert student_t_two_sided(-t, 2) == pytest.approx(exact_even(t, 2), rel=1e-10)
    assert student_t_two_sided(t, 4) == pytest.approx(exact_even(t, 4), rel=1e-9)


@pytest.mark.parametrize("t", TS)
@pytest.mark.parametrize("df", [1e9, 1e10])
def test_normal_limit(t, df):
    # first-order term of the expansion in 1/df
    density = math.exp(-t * t / 2) / math.sqrt(2 * math.pi)
    expected = normal_two_sided(t) + density * (t**3 + t) / (2 * df)
    assert student_t_two_sided(t, df) == pytest.approx(expected, rel=2e-9 if df == 1e10 or t < 30 else 1e-6)


@pytest.mark.parametrize("t", TS)
def test_no_jump_at_ten_million_degrees_of_freedom(t):
    below, above = student_t_two_sided(t, 1e7 * (1 - 1e-9)), student_t_two_sided(t, 1e7 * (1 + 1e-9))
    assert below == pytest.approx(above, rel=1e-8)


def test_undefined_and_infinite():
    assert math.isnan(student_t_two_sided(float("nan"), 5)) and math.isnan(student_t_two_sided(1.0, 0))
    assert student_t_two_sided(float("inf"), 5) == 0.0
