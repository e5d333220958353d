"""Generalised Stirling numbers for the Pitman-Yor Chinese restaurant process.

S(c, t) is the total weight of all seatings of c customers at t tables. Small values are computed
by recurrence. For arbitrary c, S(c, t) * t! * d ** t / c! is the coefficient of z ** c in y ** t,
where y = 1 - (1 - z) ** d and d is the discount. That coefficient is evaluated with Cauchy's
integral formula using a fixed number of quadrature nodes, on a contour that crosses the real axis
at the saddle point and bends towards the path of steepest descent.
"""

from __future__ import annotations

import math

import numpy as np

_BISECTION_STEPS = 36
_CONTOUR_SLOPE = math.tan(math.pi / 8)
_QUADRATURE_STEP = 0.07
_QUADRATURE_NODES = np.arange(_QUADRATURE_STEP / 2, 7.2, _QUADRATURE_STEP)


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Return a lookup table of log S(c, t), indexed by ``[c, t]``, computed by recurrence."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[1, 1] = 0
    for n in range(1, max_customers):
        prev_row = log_s[n, 1 : n + 1]
        log_factors = np.log(n - discount * np.arange(1, n + 1))
        log_s[n + 1, 1 : n + 1] = prev_row + log_factors
        log_s[n + 1, 2 : n + 2] = np.logaddexp(log_s[n + 1, 2 : n + 2], prev_row)
    return log_s


def log_seating_weights(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute log(S(c, t) / c!) element-wise. Requires 1 <= t <= c and c >= 2."""
    clipped_tables = np.minimum(tables, customers - 1)
    log_coeff = _log_coefficient(
        customers[:, None] * 1.0, clipped_tables[:, None] * 1.0, discount
    )
    scaled = np.where(tables < customers, log_coeff - tables * math.log(discount), 0)
    return scaled - np.fromiter(map(math.lgamma, tables + 1), float)


def _log_coefficient(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Integrate over log z, with nodes dense near the saddle point and sparse towards pi."""
    saddle, width = _find_saddle_point(customers, tables, discount)
    mapped_nodes = _QUADRATURE_NODES + (_QUADRATURE_NODES / 6) ** 17
    map_derivative = 1 + 17 / 6 * (_QUADRATURE_NODES / 6) ** 16
    tangent = width * np.sinh(mapped_nodes) / 2
    angle = 2 * np.arctan(tangent)
    jacobian = width * np.cosh(mapped_nodes) * map_derivative / (1 + tangent**2)
    chord = np.hypot(2 * np.sin(angle / 2), width)
    log_z = saddle + _CONTOUR_SLOPE * (chord - width) + 1j * angle
    contour_direction = 1 - 1j * _CONTOUR_SLOPE * np.sin(angle) / chord

    log_peak = tables * _log_y(saddle + 0j, discount).real
    log_decay = customers * (saddle - log_z)
    integrand = np.exp(tables * _log_y(log_z, discount) - log_peak + log_decay)
    # Where y ** t is close to 1, subtract 1 to avoid losing precision. That term integrates to 0.
    integrand -= (log_peak > -1) * np.exp(log_decay - np.maximum(log_peak, -1))
    quadrature_terms = (
        (integrand * contour_direction).real * jacobian * _QUADRATURE_STEP / math.pi
    )
    return (
        np.log(quadrature_terms.sum(axis=1)) + (log_peak - customers * saddle).ravel()
    )


def _find_saddle_point(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find the saddle point by bisection and return its log z and the width of the peak.

    At the saddle point, the expected total size of the tables equals the number of customers. An
    extra 1 / log z term keeps the solution away from the branch point at z = 1.
    """
    log_scale = np.full(tables.shape, -16.0)
    step = 10.0
    for _ in range(_BISECTION_STEPS):
        log_z = -np.exp(log_scale)
        log_one_minus_z = _log_one_minus_exp(log_z + 0j)
        log_size = (
            log_z
            + (discount - 1) * log_one_minus_z
            - _log_one_minus_exp(discount * log_one_minus_z)
        )
        mean_size = discount * np.exp(log_size.real)
        log_scale = log_scale - step * np.sign(
            customers - tables * mean_size + 1 / log_z
        )
        step = step / 2
    variance = mean_size * (1 - mean_size + (1 - discount) / np.expm1(-log_z))
    return log_z, (tables * variance + log_z**-2) ** -0.5


def _log_y(log_z: np.ndarray, discount: float) -> np.ndarray:
    return _log_one_minus_exp(discount * _log_one_minus_exp(log_z))


def _log_one_minus_exp(x: np.ndarray) -> np.ndarray:
    """Compute log(1 - exp(x)) for complex x, numerically stable when exp(x) is near 0 or 1."""
    modulus = np.exp(x.real)
    one_minus_cos = 2 * np.sin(x.imag / 2) ** 2
    real = modulus * one_minus_cos - np.expm1(x.real)
    imaginary = -modulus * np.sin(x.imag)
    log_abs_squared = np.log(real**2 + imaginary**2)
    np.log1p(
        modulus * (modulus + 2 * one_minus_cos - 2),
        out=log_abs_squared,
        where=modulus < 0.5,
    )
    return log_abs_squared / 2 + 1j * np.arctan2(imaginary, real)
