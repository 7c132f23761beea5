"""Parsing landed lookup replies (code status and concept ingredients).

Replies are landed as text bodies, one per looked-up key. A NULL body is a
failed request; a body that is not a JSON object (an error page) is a failure
too. ``json_object_keys`` is NULL exactly for text that is not a JSON object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtide.sources.schemas import RELATED_BODY, STATUS_BODY

FAILED_STATUS = "QUERY_FAILED"


def _is_json_object(body):
    return body.isNotNull() & F.json_object_keys(body).isNotNull()


def parse_code_status(replies: DataFrame) -> DataFrame:
    """ndc11, status, active, rxcui and concept_name of each code-status reply.

    Empty rxcui or concept name becomes NULL; a failed reply gets status
    ``QUERY_FAILED``; a JSON object without ``ndcStatus`` gives NULLs.
    """
    ok = _is_json_object(F.col("body"))
    st = F.from_json(F.col("body"), STATUS_BODY)["ndcStatus"]
    return replies.select(
        "ndc11",
        F.when(ok, st["status"]).otherwise(F.lit(FAILED_STATUS)).alias("status"),
        F.when(ok, st["active"]).alias("active"),
        F.when(ok, F.nullif(st["rxcui"], F.lit(""))).alias("rxcui"),
        F.when(ok, F.nullif(st["conceptName"], F.lit(""))).alias("concept_name"),
    )


def parse_related_ingredients(replies: DataFrame) -> DataFrame:
    """rxcui, ingredient and failed flag of each concept-to-ingredient reply.

    Names come from every concept group with tty exactly ``IN``; they are
    lower-cased, NULL and empty names dropped, deduplicated, sorted and joined
    with ``"; "``. NULL when no name remains.
    """
    ok = _is_json_object(F.col("body"))
    groups = F.from_json(F.col("body"), RELATED_BODY)["relatedGroup"]["conceptGroup"]
    in_groups = F.filter(F.coalesce(groups, F.array()), lambda g: g["tty"] == F.lit("IN"))
    names = F.flatten(F.transform(
        in_groups,
        lambda g: F.transform(F.coalesce(g["conceptProperties"], F.array()),
                              lambda p: F.lower(p["name"])),
    ))
    kept = F.array_sort(F.array_distinct(F.filter(names, lambda n: n.isNotNull() & (n != ""))))
    return replies.select(
        "rxcui",
        F.when(ok, F.nullif(F.array_join(kept, "; "), F.lit(""))).alias("ingredient"),
        (~ok).alias("failed"),
    )
