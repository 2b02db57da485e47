"""Column expressions shared by every operator."""

from closeflow.functions.text import (
    ACTIVE,
    CLOSED,
    digits_like,
    is_active,
    is_closed,
    norm,
    row_key,
    ts_key,
    ts_text,
)

__all__ = ["ACTIVE", "CLOSED", "digits_like", "is_active", "is_closed", "norm", "row_key", "ts_key", "ts_text"]
