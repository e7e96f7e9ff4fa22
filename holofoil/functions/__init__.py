"""Column builders: attribute lookup, keys, classifiers, number parsing, formatting.

Every function here returns a native ``Column`` expression, so it runs
inside whole-stage code generation with no Python in the per-row path.
"""

from holofoil.functions.classify import ERA_RULES, SEALED_WORDS, era, product_type
from holofoil.functions.numbers import decimal_or_null, is_decimal_text
from holofoil.functions.text import attribute, contains_ignore_case, product_key

__all__ = [
    "ERA_RULES",
    "SEALED_WORDS",
    "attribute",
    "contains_ignore_case",
    "decimal_or_null",
    "era",
    "is_decimal_text",
    "product_key",
    "product_type",
]
