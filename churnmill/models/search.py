"""Hyperparameter search that proposes new settings from completed trials.

Candidates are sampled on a log scale around the best trial, with a radius that shrinks as trials
accumulate and a shift in the direction of decreasing loss. Proposals are deterministic given the
earlier results, so a resumed search proposes the same trials.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np

from churnmill.models.settings import BoostingSettings

# Lower and upper bound of each hyperparameter. Integer bounds indicate an integer hyperparameter.
SEARCH_SPACE = {
    "n_estimators": (5, 250),
    "max_depth": (2, 8),
    "learning_rate": (0.02, 0.3),
}

_INITIAL_RADIUS = 0.25
_MAX_DRAWS = 1000


def propose_settings(
    trials: Sequence[tuple[BoostingSettings, float]],
    num_proposals: int,
    search_space: Mapping[str, tuple[float, float]] = SEARCH_SPACE,
) -> list[BoostingSettings]:
    """Propose ``num_proposals`` untried settings, given the settings and loss of each completed trial."""
    log_low, log_high = np.log(np.transpose(list(search_space.values())))
    tried = [settings for settings, _ in trials]
    points = (
        np.log(
            [[getattr(settings, name) for name in search_space] for settings in tried]
        )
        - log_low
    ) / (log_high - log_low)
    losses = np.array([loss for _, loss in trials])
    best_index = losses.argmin()

    radius = _INITIAL_RADIUS / np.sqrt(len(trials))
    descent_direction = -(losses - losses.mean()) @ (points - points.mean(axis=0))
    centre = points[best_index] + radius / 2 * descent_direction / (
        np.linalg.norm(descent_direction) or 1
    )

    rng = np.random.default_rng([tried[best_index].random_state, len(trials)])
    proposals = []
    for _ in range(_MAX_DRAWS):
        values = np.exp(log_low + (log_high - log_low) * rng.normal(centre, radius))
        overrides = {
            name: _round_and_clip(value, *search_space[name])
            for name, value in zip(search_space, values.tolist())
        }
        candidate = replace(tried[best_index], **overrides)
        if candidate not in (*tried, *proposals):
            proposals.append(candidate)
        if len(proposals) == num_proposals:
            return proposals
    raise ValueError(
        "The search space has no untried settings left near the best trial."
    )


def _round_and_clip(value: float, lower_bound: float, upper_bound: float) -> float:
    rounded = round(value) if isinstance(lower_bound, int) else round(value, 3)
    return min(max(rounded, lower_bound), upper_bound)
