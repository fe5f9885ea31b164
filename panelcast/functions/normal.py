"""The standard normal quantile function (inverse CDF), which Spark SQL does not provide."""

from collections.abc import Sequence
from functools import reduce

from panelcast.functions.literals import double

# Numerator and denominator coefficients, highest power first, of the three rational approximations in
# Wichura (1988), "Algorithm AS 241: The percentage points of the normal distribution".
_CENTRAL_COEFFICIENTS = (
    (
        2.5090809287301227e3,
        3.3430575583588128e4,
        6.7265770927008701e4,
        4.5921953931549871e4,
        1.3731693765509461e4,
        1.9715909503065514e3,
        1.3314166789178438e2,
        3.3871328727963666,
    ),
    (
        5.2264952788528546e3,
        2.8729085735721943e4,
        3.9307895800092711e4,
        2.1213794301586596e4,
        5.3941960214247511e3,
        6.8718700749205791e2,
        4.2313330701600911e1,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        7.7454501427834141e-4,
        2.2723844989269185e-2,
        2.4178072517745061e-1,
        1.2704582524523684,
        3.6478483247632046,
        5.7694972214606914,
        4.6303378461565453,
        1.4234371107496836,
    ),
    (
        1.0507500716444168e-9,
        5.4759380849953449e-4,
        1.5198666563616457e-2,
        1.4810397642748007e-1,
        6.8976733498510000e-1,
        1.6763848301838038,
        2.0531916266377588,
        1.0,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        2.0103343992922881e-7,
        2.7115555687434876e-5,
        1.2426609473880784e-3,
        2.6532189526576123e-2,
        2.9656057182850489e-1,
        1.7848265399172913,
        5.4637849111641144,
        6.6579046435011038,
    ),
    (
        2.0442631033899398e-15,
        1.4215117583164459e-7,
        1.8463183175100547e-5,
        7.8686913114561326e-4,
        1.4875361290850615e-2,
        1.3692988092273581e-1,
        5.9983220655588794e-1,
        1.0,
    ),
)


def normal_quantile(probability: str) -> str:
    """Compute the standard normal quantile, accurate to about 15 digits for probabilities strictly between 0 and 1."""
    offset = f"({probability} - 0.5D)"
    tail_distance = f"sqrt(-ln(least({probability}, 1 - {probability})))"
    return (
        f"CASE WHEN abs({offset}) <= 0.425D THEN {offset} * {_polynomial_ratio(_CENTRAL_COEFFICIENTS, f'(0.180625D - {offset} * {offset})')} "
        f"WHEN {tail_distance} <= 5 THEN signum({offset}) * {_polynomial_ratio(_TAIL_COEFFICIENTS, f'({tail_distance} - 1.6D)')} "
        f"ELSE signum({offset}) * {_polynomial_ratio(_FAR_TAIL_COEFFICIENTS, f'({tail_distance} - 5)')} END"
    )


def plotting_position(rank: str, sample_size: str) -> str:
    """Estimate the median of the ``rank``-th uniform order statistic of ``sample_size`` values (Filliben 1975)."""
    max_position = f"power(0.5D, 1D / {sample_size})"
    return (
        f"CASE {rank} WHEN {sample_size} THEN {max_position} WHEN 1 THEN 1 - {max_position} "
        f"ELSE ({rank} - 0.3175D) / ({sample_size} + 0.365D) END"
    )


def _polynomial_ratio(polynomials: Sequence[Sequence[float]], x: str) -> str:
    numerator, denominator = (
        reduce(
            lambda acc, coefficient: f"({acc} * {x} + {coefficient})",
            map(double, coefficients),
        )
        for coefficients in polynomials
    )
    return f"{numerator} / {denominator}"
