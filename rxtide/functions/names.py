"""Canonical molecule names: salt-free, sorted ingredient lists.

A drug name is lower-cased and trimmed, split into ingredients on ``;``, ``,``,
``/`` or `` and ``, and each ingredient loses trailing salt or hydrate words
(never its first word). The distinct ingredients are sorted and joined with
``"; "``. Everything runs as built-in array and regex expressions, so it stays
inside the JVM; it is meant for dictionaries (thousands of names), not claims.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salt, ester and hydrate words stripped from the end of an ingredient name.
SALT_TOKENS = (
    "acetate", "anhydrous", "benzoate", "besylate", "bitartrate", "bromide",
    "calcium", "caproate", "carbonate", "chloride", "citrate", "decanoate",
    "dihydrate", "diphosphate", "dipotassium", "fumarate", "gluconate", "hcl",
    "hemifumarate", "hydrobromide", "hydrochloride", "lactate", "magnesium",
    "maleate", "mesylate", "monohydrate", "mononitrate", "nitrate", "oxalate",
    "palmitate", "phosphate", "potassium", "propionate", "salicylate",
    "sesquihydrate", "sodium", "stearate", "succinate", "sulfate", "sulphate",
    "tartrate", "tosylate", "trihydrate", "valerate",
)

# Separators between ingredients, with any surrounding (Unicode) white space.
INGREDIENT_SEPARATOR = r"(?U)\s*(?:;|,|/| and )\s*"
# One or more trailing " <salt>" words; the leading space protects the first word.
TRAILING_SALTS = "(?: (?:" + "|".join(SALT_TOKENS) + "))+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_ingredient(c) -> Column:
    """Sorted, salt-free ``"; "``-joined molecule list of a drug name ('' if none)."""
    text = F.regexp_replace(F.lower(_col(c)), r"(?U)^\s+|\s+$", "")
    parts = F.filter(F.split(text, INGREDIENT_SEPARATOR, -1), lambda p: p != F.lit(""))
    parts = F.transform(
        parts,
        lambda p: F.regexp_replace(F.regexp_replace(p, r"(?U)\s+", " "), TRAILING_SALTS, ""),
    )
    return F.array_join(F.array_sort(F.array_distinct(parts)), "; ")
