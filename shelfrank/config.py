"""Default parameters of the candidate-selection model and its jobs."""

from __future__ import annotations

from dataclasses import dataclass, field

# Model and serving defaults: rank-10 explicit ALS, 10 iterations,
# regularisation 1.0, and 1,000 candidates per request.
DEFAULT_RANK = 10
DEFAULT_MAX_ITER = 10
DEFAULT_REG_PARAM = 1.0
DEFAULT_N_CANDIDATES = 1000
DEFAULT_SEED = 42

# Tuning grid: regularisation x rank x iterations, validated with cold start "drop".
GRID_REG_PARAMS = (0.01, 0.1)
GRID_RANKS = (10, 15)
GRID_MAX_ITERS = (5, 10)
N_FOLDS = 3

# Hash split: rows whose bucket (0..99) is below this go to training.
TRAIN_PERCENT = 80

# Placeholder text for a request record that carries no key.
NO_KEY = "NO_KEY"

# Trial history: every catalogue book whose id is a multiple of 500 gets 5.0.
PROBE_MODULUS = 500
PROBE_RATING = 5.0

# Sample reader of the single-user demo.
SAMPLE_USER_IDX = 2123


@dataclass(frozen=True)
class AlsParams:
    """Hyper-parameters of one ALS fit; everything else keeps Spark's default."""

    rank: int = DEFAULT_RANK
    max_iter: int = DEFAULT_MAX_ITER
    reg_param: float = DEFAULT_REG_PARAM
    cold_start: str = "drop"
    seed: int = DEFAULT_SEED
    num_user_blocks: int | None = None
    num_item_blocks: int | None = None
    extra: dict = field(default_factory=dict)


def default_grid() -> list[AlsParams]:
    """The eight validation configurations, in reg, rank, iterations order."""
    return [
        AlsParams(rank=r, max_iter=it, reg_param=reg, cold_start="drop")
        for reg in GRID_REG_PARAMS
        for r in GRID_RANKS
        for it in GRID_MAX_ITERS
    ]
