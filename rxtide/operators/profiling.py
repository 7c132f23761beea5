"""Profiling aggregates over staged claims: top products, trends, suppression.

Inputs are staged claims (see :mod:`rxtide.operators.staging`). *Visible*
rows are those with ``suppressed = false``. Percentages round half away from
zero. Every aggregate runs partial (map-side) before its shuffle; the only
windows without a partition key run over a handful of already-aggregated rows
(suppression groups, or the ranked top-k names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxtide.operators.staging import visible

RX = "number_of_prescriptions"
AMT = "total_amount_reimbursed"


def _limit_scope(df: DataFrame, year=None, state=None) -> DataFrame:
    if year is not None:
        df = df.where(F.col("year") == F.lit(int(year)))
    if state is not None:
        df = df.where(F.col("state") == F.lit(state))
    return df


def _pct(num, den, scale: int = 1):
    return F.round(F.try_divide(F.lit(100.0) * num, F.nullif(den, F.lit(0))), scale)


def top_products(staged: DataFrame, k: int = 10, year=None, state=None) -> DataFrame:
    """Product names with the most visible prescriptions, spend in millions (1 dp)."""
    agg = (
        _limit_scope(visible(staged), year, state)
        .groupBy("product_name")
        .agg(F.sum(RX).alias("rx"), F.sum(AMT).alias("_amt"))
    )
    return (
        agg.orderBy(F.col("rx").desc_nulls_last(), F.col("product_name").asc_nulls_last())
        .limit(k)
        .select("product_name", "rx", F.round(F.col("_amt") / 1e6, 1).alias("spend_millions"))
    )


def quarterly_trend(staged: DataFrame, year=None, state=None) -> DataFrame:
    """Visible prescriptions and rows per (year, quarter), in time order."""
    return (
        _limit_scope(visible(staged), year, state)
        .groupBy("year", "quarter")
        .agg(F.sum(RX).alias("rx"), F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.col("year").asc_nulls_last(), F.col("quarter").asc_nulls_last())
    )


def suppression_share(staged: DataFrame, year=None, state=None) -> DataFrame:
    """Rows and percent of all rows by suppression flag (NULL is its own group)."""
    groups = (_limit_scope(staged, year, state).groupBy("suppressed")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    # At most three groups remain, so a window over all of them is tiny.
    total = F.sum("n_rows").over(Window.partitionBy(F.lit(1)))
    return groups.select("suppressed", "n_rows", _pct(F.col("n_rows"), total).alias("pct"))


def channel_split(staged: DataFrame, year=None, state=None) -> DataFrame:
    """Visible rows and prescriptions per payment channel."""
    return (
        _limit_scope(visible(staged), year, state)
        .groupBy("utilization_type")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(RX).alias("rx"))
    )


def suppression_rate(staged: DataFrame, by: str = "channel") -> DataFrame:
    """Suppressed share per channel, or per state and channel.

    ``suppressed_rows`` is NULL, not 0, for a group with no suppressed row, and
    so is its percentage.
    """
    if by == "channel":
        keys = ["utilization_type"]
    elif by in ("state_channel", "state"):
        keys = ["state", "utilization_type"]
    else:
        raise ValueError("by must be 'channel' or 'state_channel'")
    out = staged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum(F.when(F.col("suppressed"), F.lit(1))).cast("long").alias("suppressed_rows"),
    )
    if "state" not in keys:
        out = out.withColumn("state", F.lit(None).cast("string"))
    return out.select(
        "state", "utilization_type", "total_rows", "suppressed_rows",
        _pct(F.col("suppressed_rows"), F.col("total_rows")).alias("pct_suppressed"))


def volume_concentration(staged: DataFrame, cuts=(50, 100, 500), year=None,
                         state=None) -> DataFrame:
    """Name count and volume share of the top-ranked product names.

    Names rank by visible prescriptions (NULL as 0), ties by name. Only the
    largest cut's names are ranked (a distributed top-k), and the totals come
    from the full per-name aggregate.
    """
    cuts = sorted(int(c) for c in cuts)
    per_name = (
        _limit_scope(visible(staged), year, state)
        .groupBy("product_name")
        .agg(F.coalesce(F.sum(RX), F.lit(0)).alias("rx"))
    )
    top = per_name.orderBy(F.col("rx").desc(), F.col("product_name").asc_nulls_last()).limit(cuts[-1])
    rank = Window.orderBy(F.col("rx").desc(), F.col("product_name").asc_nulls_last())
    ranked = top.withColumn("_rank", F.row_number().over(rank))
    # The ranked names (at most the largest cut) join back to every name, so
    # one aggregate gives the totals and the cut sums together.
    joined = per_name.join(
        F.broadcast(ranked.select(F.col("product_name").alias("_name"), "_rank")),
        F.col("product_name").eqNullSafe(F.col("_name")), "left")
    return joined.agg(
        F.count(F.lit(1)).cast("long").alias("n_names"),
        F.count("_rank").cast("long").alias("n_in_top"),
        *[_pct(F.coalesce(F.sum(F.when(F.col("_rank") <= c, F.col("rx"))), F.lit(0)),
               F.sum("rx")).alias(f"pct_top_{c}") for c in cuts],
    )


def latest_year(staged: DataFrame) -> DataFrame:
    """One-row frame with the latest year of visible claims."""
    return visible(staged).agg(F.max("year").alias("_year"))


def channel_share_by_state(staged: DataFrame, year=None) -> DataFrame:
    """For one year (default the latest): rows, rx and channel share of each state's rx."""
    vis = visible(staged)
    if year is None:
        vis = vis.join(F.broadcast(latest_year(staged)), F.col("year") == F.col("_year")).drop("_year")
    else:
        vis = vis.where(F.col("year") == F.lit(int(year)))
    agg = vis.groupBy("state", "utilization_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(RX).alias("rx"))
    state_total = F.sum("rx").over(Window.partitionBy("state"))
    return agg.select("state", "utilization_type", "n_rows", "rx",
                      _pct(F.col("rx"), state_total).alias("pct_of_state"))


def channel_share_by_quarter(staged: DataFrame, year=None, state: str = "CA") -> DataFrame:
    """For one year and state: rx and channel share of each quarter's rx."""
    vis = visible(staged).where(F.col("state") == F.lit(state))
    if year is None:
        vis = vis.join(F.broadcast(latest_year(staged)), F.col("year") == F.col("_year")).drop("_year")
    else:
        vis = vis.where(F.col("year") == F.lit(int(year)))
    agg = vis.groupBy("quarter", "utilization_type").agg(F.sum(RX).alias("rx"))
    quarter_total = F.sum("rx").over(Window.partitionBy("quarter"))
    return agg.select("quarter", "utilization_type", "rx",
                      _pct(F.col("rx"), quarter_total).alias("pct_of_quarter"))
