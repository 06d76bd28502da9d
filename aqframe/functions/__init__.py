"""Column expressions: rounding rules, health bands, labels and statistics.

All of them build native Spark expressions, so they stay inside whole-stage
code generation and need no Python on the executors.
"""

from aqframe.functions.labels import (
    classify_band,
    feature_group,
    is_winter,
    month_name,
    skill_label,
)
from aqframe.functions.rounding import (
    round_half_even,
    round_half_even_int,
    round_like_python,
)
from aqframe.functions.stats import normal_two_sided_p, safe_pearson

__all__ = [
    "classify_band",
    "feature_group",
    "is_winter",
    "month_name",
    "skill_label",
    "round_half_even",
    "round_half_even_int",
    "round_like_python",
    "normal_two_sided_p",
    "safe_pearson",
]
