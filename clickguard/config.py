"""Constants shared by the jobs: feature width, split rule, metric grids."""

from __future__ import annotations

# Number of numeric features in every visit record.
FEATURE_DIM = 75

# Reproducible split: h = first 8 hex digits of md5('<seed>:' || uuid).
SPLIT_SEED = 42
TEST_BOUND = 858993459        # h below this -> 'test' (20% of 2**32)
VALIDATION_BOUND = 1546188226  # h below this -> 'validation' (next 16%)
SPLITS = ("train", "validation", "test")

# Classification threshold: spam when the probability is strictly above it.
DEFAULT_THRESHOLD = 0.5

# Thresholds of the precision/recall sweep.
SWEEP_THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9)

# Threshold grid of the ROC and PR areas: -eps, i/(n-1) for i = 1..n-2, 1+eps.
GRID_SIZE = 200
GRID_EPSILON = 1e-7

# Probability clipping used by the binary cross-entropy.
BCE_EPSILON = 1e-7

# Standardised features are clamped to [-CLIP_LIMIT, CLIP_LIMIT].
CLIP_LIMIT = 5.0

# Names under which a model's input and output are exported.
EXPORT_INPUT_NAME = "input:0"
EXPORT_OUTPUT_NAME = "pred_label:0"

# Field names of a visit record, in file order.
VISIT_FIELDS = ("uuid", "visit_time", "user_id", "item_id", "features")
LABELLED_FIELDS = VISIT_FIELDS + ("label",)


def grid_thresholds(size: int = GRID_SIZE, eps: float = GRID_EPSILON) -> list[float]:
    """The fixed threshold grid used by the ROC and PR areas."""
    inner = [i / (size - 1) for i in range(1, size - 1)]
    return [-eps] + inner + [1.0 + eps]
