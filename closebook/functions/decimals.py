"""Exact arithmetic on ``decimal(38,8)`` amounts, over the type's full range.

At maximum precision Spark reduces the scale to make room for a carry, so a change from 0.00000003 to
0.00000005 would round to zero. These helpers avoid precision loss by working on integers: either *unscaled
values* (multiples of 0.00000001), or an amount's integer and fractional parts separately.
They never negate an amount, as Spark rounds that to 34 digits. Amounts are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE_FACTOR = 10**8
_MILLION = 10**6


def _integer_part_sql(amount: str) -> str:
    return f"if({amount} < 0, ceil({amount}), floor({amount}))"


def _unscaled_fraction_sql(amount: str) -> str:
    return f"bigint({amount} % 1 * {_SCALE_FACTOR})"


def _unscaled_value_sql(amount: str) -> str:
    return f"({_integer_part_sql(amount)} * {_SCALE_FACTOR} + {_unscaled_fraction_sql(amount)})"


def _sign_of_sum_sql(*terms: tuple[int | str, str]) -> str:
    approx_terms = [f"double({amount}) * ({factor})" for factor, amount in terms]
    approx_sum = " + ".join(approx_terms)
    magnitude = " + ".join(f"abs({term})" for term in approx_terms)
    integer_sum = " + ".join(
        f"{_integer_part_sql(amount)} * ({factor})" for factor, amount in terms
    )
    fraction_sum = " + ".join(
        f"{_unscaled_fraction_sql(amount)} * ({factor})" for factor, amount in terms
    )
    # Beyond a billion the integer sum alone determines the sign, so clamp it to fit the result in a long.
    clamped_sum = f"bigint(greatest(least({integer_sum}, {10**9}), {-(10**9)})) * {_SCALE_FACTOR} + {fraction_sum}"
    return f"if(abs({approx_sum}) > 1e-12 * ({magnitude}), signum({approx_sum}), signum({clamped_sum}))"


def sign_of_sum(*terms: tuple[int, str]) -> Column:
    """Return the exact sign (-1, 0 or 1) of a weighted sum of amounts, with integer factors of up to ten million.

    Uses doubles when the sum is far from zero, and falls back to slower decimal arithmetic otherwise.
    """
    return F.expr(_sign_of_sum_sql(*terms))


def difference(left: str, right: str) -> Column:
    """Return ``left - right`` with all eight decimal places, or null on overflow."""
    narrow_diff = (
        f"try_cast({left} AS decimal(37,8)) - try_cast({right} AS decimal(37,8))"
    )
    unscaled_args = f"{_unscaled_value_sql(left)}, {_unscaled_value_sql(right)}"
    return F.expr(
        f"coalesce({narrow_diff}, try_cast(string(try_subtract({unscaled_args})) || 'E-8' AS decimal(38,8)))"
    )


def ratio(amount: Column | str, base: Column | str) -> Column:
    """Return ``amount / base`` as a double. Divides unscaled values so that equal ratios yield the same double."""
    columns = (
        F.expr(value) if isinstance(value, str) else value for value in (amount, base)
    )
    return F.try_divide(
        *(F.rint(column.cast("double") * _SCALE_FACTOR) for column in columns)
    )


def growth(start: str, end: str) -> Column:
    """Return ``(end - start) / start`` truncated toward zero to six decimal places, or null if ``start`` is zero.

    The integer part of ``end / start`` comes from dividing unscaled values. The six decimal places are estimated
    with doubles, and an exact comparison determines whether the estimate is above, equal to or below the true value.
    """
    quotient = f"abs(try_divide({_unscaled_value_sql(end)} - {_unscaled_value_sql('rest')}, {_unscaled_value_sql(start)}))"
    lower_bound = f"({quotient} + (guess - int(side < 0)) * 0.000001)"
    truncated = f"if(({start} < 0) != ({end} < 0), -1 - below, below - 1 + int(below < 1 AND side != 0) * 0.000001)"
    bindings = {
        "rest": f"try_mod({end}, {start})",
        "guess": f"int(rint(abs(try_divide(double(rest), double({start}))) * {_MILLION}))",
        "side": _sign_of_sum_sql(
            (f"{_MILLION} * int(signum(rest))", "rest"),
            (f"-guess * int(signum({start}))", start),
        ),
        "below": lower_bound,
    }
    # SQL expressions have no local variables. Bind each value with a single-element transform to evaluate it once.
    for name, value in reversed(bindings.items()):
        truncated = f"transform(array({value}), {name} -> {truncated})[0]"
    return F.expr(truncated).try_cast("decimal(38,6)")


def fraction_digits(numerator: str, denominator: str) -> Column:
    """Return the first 48 decimal places of ``numerator / denominator`` as a sort key, using long division.

    Both must be positive. The key distinguishes any two fractions of amounts below 10^16, even where doubles tie.
    """
    divisor = F.expr(_unscaled_value_sql(denominator))
    remainder = F.expr(_unscaled_value_sql(numerator))
    digit_groups = []
    for _ in range(4):
        dividend = F.try_multiply(remainder, F.lit(10**12))
        remainder = F.try_mod(dividend, divisor)
        digit_groups.append(F.try_divide(dividend - remainder, divisor))
    return F.array(*digit_groups)
