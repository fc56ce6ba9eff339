"""Column expressions: code labels, period text, log scale and NaN handling."""

from disputelens.functions.labels import (
    code_label,
    outcome_label,
    period_label,
    role_label,
)
from disputelens.functions.numeric import log_scale, nan_to_null, present

__all__ = [
    "code_label",
    "outcome_label",
    "period_label",
    "role_label",
    "log_scale",
    "nan_to_null",
    "present",
]
