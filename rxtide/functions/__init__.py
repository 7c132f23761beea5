"""Column expressions shared by the operators. All are built-in Spark functions."""

from rxtide.functions.calendar import quarter_index, year_of_index, quarter_of_index
from rxtide.functions.names import canonical_ingredient, SALT_TOKENS
from rxtide.functions.numeric import (
    lenient_double, lenient_long, strict_int, trimmed, round_half_away, round_half_even,
)
from rxtide.functions.keys import directory_key, claim_key

__all__ = [
    "quarter_index", "year_of_index", "quarter_of_index",
    "canonical_ingredient", "SALT_TOKENS",
    "lenient_double", "lenient_long", "strict_int", "trimmed",
    "round_half_away", "round_half_even",
    "directory_key", "claim_key",
]
