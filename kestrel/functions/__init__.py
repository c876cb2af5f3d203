"""Column expressions shared by the jobs: parsing, tokenising, hashing."""

from kestrel.functions.hashing import uniform_from_key
from kestrel.functions.numbers import required, to_double, to_int, to_long
from kestrel.functions.text import comma_fields, space_fields, space_tokens, strip_controls, upper_text

__all__ = [
    "comma_fields",
    "required",
    "space_fields",
    "space_tokens",
    "strip_controls",
    "to_double",
    "to_int",
    "to_long",
    "uniform_from_key",
    "upper_text",
]
