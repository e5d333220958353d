"""Gibbs sampling steps for the Chinese restaurant representation of a Pitman-Yor process.

Predictions depend only on how many tables serve each dish. Given a restaurant's auxiliary rate
and its parent's probabilities, its dishes are conditionally independent. The c customers of a
dish then occupy t tables with probability proportional to S(c, t) * weight ** t, where S is a
generalised Stirling number and the weight is the rate times the parent's probability. The table
counts of all dishes can therefore be resampled in parallel, on any number of machines.

The parent's probabilities are also sampled in parallel. Given its own rate and seating, they are
independent masses normalised by their sum (Pitman and Yor, 1997, proposition 21).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from lauda.llm.stirling import log_seating_weights, log_stirling

_MAX_ENUMERATED_CUSTOMERS = 256
_NEWTON_STEPS = 25
_PROPOSALS_PER_BATCH = 96


class Prior(NamedTuple):
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def draw_rate(self, tables: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample each restaurant's auxiliary rate given its table count."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def predict(
        self, customers, tables, total_customers, total_tables, parent_prob
    ) -> np.ndarray:
        """Return a dish's probability given its counts, restaurant totals and ``parent_prob``."""
        new_table_weight = self.strength + self.discount * total_tables
        discounted_count = customers - self.discount * tables
        return (discounted_count + new_table_weight * parent_prob) / (
            self.strength + total_customers
        )


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables for each dish given its customer count and weight.

    Sampling is exact at every count. Dishes with few customers enumerate all outcomes, which is
    fastest, and the rest use rejection sampling.
    """
    tables = np.minimum(customers, 1)
    log_weights = np.log(np.maximum(weights, 1e-300, dtype=np.float64))
    small_dishes = np.flatnonzero(
        (customers > 1) & (customers <= _MAX_ENUMERATED_CUSTOMERS)
    )
    small_dishes = small_dishes[np.argsort(customers[small_dishes], kind="stable")]
    counts, group_starts = np.unique(customers[small_dishes], return_index=True)
    stirling = log_stirling(int(counts.max(initial=1)), discount)
    for count, dishes in zip(counts, np.split(small_dishes, group_starts[1:])):
        log_powers = np.outer(np.arange(count), log_weights[dishes])
        logits = stirling[count, 1 : count + 1, None] + log_powers
        cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        tables[dishes] += (cumulative < rng.random(len(dishes)) * cumulative[-1]).sum(
            axis=0
        )
    if len(large_dishes := np.flatnonzero(customers > _MAX_ENUMERATED_CUSTOMERS)):
        tables[large_dishes] = _rejection_sample_tables(
            customers[large_dishes], log_weights[large_dishes], discount, rng
        )
    return tables


def sample_dish_masses(
    customers: np.ndarray,
    tables: np.ndarray,
    weight: float,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Draw exact samples of the unnormalised probabilities of dishes that share one weight.

    The mass of a dish's occupied tables is gamma distributed, and that of its infinitely many empty
    tables follows a tilted stable distribution. Both are additive, so several dishes can be pooled
    into one draw by summing their counts and weights.
    """
    unoccupied_mass = _sample_tilted_stable(
        len(customers), weight / discount, discount, rng
    )
    return rng.gamma(customers - discount * tables) + unoccupied_mass


def _sample_tilted_stable(
    num_samples: int, intensity: float, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Rejection sample masses with Laplace transform exp(intensity * (1 - (1 + s) ** discount)).

    A stable variate is a function of a random angle and divisor (Kanter, 1975). For intensities up
    to 1, proposals are untilted. Above that, they come from normal and gamma distributions matched
    to the tilt (Qu, Dassios and Zhao, 2021), so a sample takes a few attempts at any intensity.
    """
    masses = np.zeros(num_samples)
    pending = np.arange(num_samples)
    complement = 1 - discount
    curvature = (intensity - 1) * discount * complement
    while intensity and (num_pending := len(pending)):
        if curvature > 1 / (2 * math.pi):
            angle = np.minimum(
                np.abs(rng.normal(0, curvature**-0.5, num_pending)), math.pi
            )
            penalty = -curvature * angle**2 / 2
        else:
            angle, penalty = math.pi * (1 - rng.random(num_pending)), 0
        sine_terms = (
            (np.sin(exponent * angle) / exponent) ** exponent
            for exponent in (discount, complement)
        )
        zolotarev_factor = math.prod(sine_terms) / np.sin(angle)
        if intensity > 1:
            divisor = rng.gamma(
                intensity * complement + 1, 1 / (intensity * complement), num_pending
            )
            excess = (
                complement * ((zolotarev_factor - 1) * divisor + np.log(divisor))
                - discount
            )
            penalty += intensity * excess - np.log(zolotarev_factor)
        else:
            divisor = rng.exponential(size=num_pending) / (
                intensity * complement * zolotarev_factor
            )
        with np.errstate(over="ignore"):
            masses[pending] = (
                intensity
                * discount
                * zolotarev_factor
                * divisor ** (-complement / discount)
            )
        pending = pending[rng.exponential(size=num_pending) < penalty + masses[pending]]
    return masses


def _rejection_sample_tables(
    customers: np.ndarray,
    log_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts by rejection, using an envelope with a flat top and geometric tails.

    The distribution is log-concave, so three of its points are enough to build the envelope.
    """

    def unnormalised_log_pmf(dishes: np.ndarray, tables: np.ndarray) -> np.ndarray:
        return (
            log_seating_weights(customers[dishes], tables, discount)
            + tables * log_weights[dishes]
        )

    pending = np.arange(len(customers))
    mean, std = _estimate_table_moments(customers - 1, log_weights, discount)
    centre = np.clip(np.rint(mean), 2, customers - 1).astype(np.int64)
    centre_log_pmf = unnormalised_log_pmf(pending, centre)
    signs = np.array([[-1], [1]])
    half_width = np.ceil(std / 2).astype(np.int64)
    too_narrow = np.ones(len(customers), bool)
    while too_narrow.any():
        half_width[too_narrow] *= 2
        edges = np.clip(centre + signs * half_width, 1, customers)
        log_drops = centre_log_pmf - np.array(
            [unnormalised_log_pmf(pending, edge) for edge in edges]
        )
        spans = np.abs(edges - centre)
        has_tail = (edges > 1) & (edges < customers)
        too_narrow = (has_tail & (log_drops < 0.25)).any(axis=0)
    slopes = np.where(has_tail, log_drops / spans, 1)
    log_top = np.maximum(log_drops / spans * spans[::-1], 0).max(axis=0)
    tail_areas = (
        has_tail
        * np.exp(np.minimum(-log_drops - log_top - slopes, 0))
        / -np.expm1(-slopes)
    )
    cum_areas = np.cumsum([*tail_areas, spans.sum(axis=0) + 1], axis=0)

    samples = np.zeros_like(customers)
    while len(pending):
        dishes = np.tile(pending, max(_PROPOSALS_PER_BATCH // len(pending), 1))
        regions = (
            cum_areas[:, dishes] < rng.random(len(dishes)) * cum_areas[-1, dishes]
        ).sum(axis=0)
        in_flat_region = regions == 2
        tail_idx = (regions % 2, dishes)
        tail_offsets = rng.geometric(-np.expm1(-slopes[tail_idx]))
        flat_proposals = rng.integers(edges[0, dishes], edges[1, dishes], endpoint=True)
        proposals = np.where(
            in_flat_region,
            flat_proposals,
            edges[tail_idx] + signs[regions % 2, 0] * tail_offsets,
        )
        log_envelope = np.where(
            in_flat_region,
            log_top[dishes],
            -log_drops[tail_idx] - tail_offsets * slopes[tail_idx],
        )
        clipped = np.clip(proposals, 1, customers[dishes])
        log_gap = (
            centre_log_pmf[dishes]
            + log_envelope
            - unnormalised_log_pmf(dishes, clipped)
        )
        accepted = (proposals == clipped) & (
            rng.exponential(size=len(dishes)) >= log_gap
        )
        samples[dishes[accepted]] = proposals[accepted]
        pending = pending[samples[pending] == 0]
    return samples


def _estimate_table_moments(
    other_customers: np.ndarray, log_weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and standard deviation of each dish's table count.

    ``other_customers`` excludes the first customer. Table sizes are tilted by q ** size so that
    their expected total equals ``other_customers``. Newton's method finds that q by solving
    weight * q * (1 - q) ** (discount - 1) = other_customers.
    """
    logit_q = np.zeros(len(other_customers))
    for _ in range(_NEWTON_STEPS):
        log_q = -np.logaddexp(0, -logit_q)
        log_1m_q = -np.logaddexp(0, logit_q)
        slope = 1 - discount * np.exp(log_q)
        logit_q -= (
            log_weights + log_q + (discount - 1) * log_1m_q - np.log(other_customers)
        ) / slope
    extra_tables = np.exp(log_weights) / discount * -np.expm1(discount * log_1m_q)
    variance = extra_tables - other_customers * np.exp(log_1m_q) / slope
    return 1 + extra_tables, np.sqrt(np.maximum(variance, 1))
