"""Product-type and era classifiers.

The rules are data: ordered lists compiled into ``CASE WHEN`` chains, so a
caller can pass its own rules and the result still runs as native code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mark a sealed product when found anywhere in the lower-cased
# name, inside words too ("Giratina" holds "tin").
SEALED_WORDS = [
    "booster box",
    "booster pack",
    "elite trainer box",
    "etb",
    "booster bundle",
    "collection",
    "tin",
    "case",
    "blister",
    "build & battle",
    "trainer box",
    "premium collection",
    "box",
    "pack",
    "display",
]

# Eras in the order they are tried against the lower-cased set name; the
# first era with a matching term wins.  Terms match anywhere, inside words
# too, except a term written with a leading "^", which must start the name.
ERA_RULES = [
    ("Scarlet & Violet", ["scarlet", "violet", "^sv", "paldea", "obsidian", "temporal", "twilight",
                          "surging", "prismatic", "journey together", "destined rivals"]),
    ("Sword & Shield", ["swsh", "sword", "shield", "evolving skies", "chilling reign", "fusion strike",
                        "brilliant stars", "silver tempest", "lost origin", "astral radiance", "crown zenith"]),
    ("Sun & Moon", ["sun", "moon", "sm", "hidden fates", "cosmic eclipse", "unbroken bonds", "team up"]),
    ("XY", ["xy", "evolutions", "phantom forces", "flashfire", "ancient origins", "roaring skies"]),
    ("Black & White", ["black", "white", "bw", "plasma", "legendary treasures"]),
    ("DP/HGSS", ["diamond", "pearl", "platinum", "heartgold", "soulsilver", "hgss"]),
    ("EX Era", ["ex", "ruby", "sapphire", "emerald", "firered", "leafgreen"]),
    ("Vintage/WOTC", ["base", "jungle", "fossil", "rocket", "gym", "neo", "legendary collection",
                      "ecard", "aquapolis", "skyridge"]),
]
FALLBACK_ERA = "Other/Promo"

DEFAULT_TYPES = ["Single", "Sealed"]
DEFAULT_ERAS = [name for name, _ in ERA_RULES[:7]]
ALL_TYPES = ["Single", "Sealed", "Other"]
ALL_ERAS = [name for name, _ in ERA_RULES] + [FALLBACK_ERA]

# White space stripped at both ends before a number or rarity counts as
# present: Unicode white space plus the ASCII separator controls.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _any_term(text: Column, terms) -> Column:
    tests = [text.startswith(t[1:]) if t.startswith("^") else text.contains(t) for t in terms]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def is_present(c) -> Column:
    """A field counts as present when it is null or non-empty after stripping.

    A null is present because the rule is applied to its text form, which is
    never empty.
    """
    c = _col(c)
    return c.isNull() | (F.regexp_replace(c, _EDGE_SPACE, "") != "")


def product_type(name, number, rarity, sealed_words=SEALED_WORDS) -> Column:
    """'Single' when number and rarity are present, else 'Sealed' on a sealed word, else 'Other'."""
    lowered = F.coalesce(F.lower(_col(name)), F.lit("none"))
    return (
        F.when(is_present(number) & is_present(rarity), F.lit("Single"))
        .when(_any_term(lowered, sealed_words), F.lit("Sealed"))
        .otherwise(F.lit("Other"))
    )


def era(set_name, rules=ERA_RULES, fallback: str = FALLBACK_ERA) -> Column:
    """Era of a set from keyword rules on its lower-cased name; null names fall back."""
    lowered = F.lower(_col(set_name))
    chain = None
    for label, terms in rules:
        test = lowered.isNotNull() & _any_term(lowered, terms)
        chain = F.when(test, F.lit(label)) if chain is None else chain.when(test, F.lit(label))
    return chain.otherwise(F.lit(fallback))
