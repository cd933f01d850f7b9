"""Detect changes in seller behaviour that do not violate any pricing rule.

A seller who starts taking deals off the platform, or giving discount codes to friends, may still
pass every per-sale check. The change is only visible against that seller's historical baseline.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tillwatch.functions.expressions import assign, case_when, columns, quoted
from tillwatch.functions.times import timestamp_literal
from tillwatch.operators.commission import RULE_KEY
from tillwatch.operators.ordering import with_row_number
from tillwatch.operators.skew import repartition_for_skew_join
from tillwatch.runtime.scratch import materialize

# Each signal is (per-sale value, part explained by the list rate, minimum standard deviation).
# Without that floor, a cent of rounding would look anomalous for a low-variance seller.
SIGNALS = {
    "log_price": ("ln(gross_amount)", "0", 0.1),
    "take_rate": (
        "try_divide(100D * commission_amount, commission_base)",
        "expected_rate",
        0.25,
    ),
    "code_use": ("IF(discount_code IS NULL, 0D, 1D)", "0", 0.25),
}

_MARKET_KEY = [*RULE_KEY, "has_rate", "signal"]


def detect_seller_shifts(
    audited: DataFrame,
    run_at: datetime,
    recent_days: int = 28,
    min_sales: int = 5,
    min_peers: int = 3,
    threshold: float = 4.0,
) -> DataFrame:
    """Return the baseline level, recent level and shift score for each seller and signal.

    The input is the output of the commission audit. Sales with a finding are excluded, since a rule
    covers them. Recent sales are compared with the seller's own baseline per product, so a change
    in product mix does not count as a shift. The market shift is then subtracted: the unweighted
    median shift of the product's *other* sellers, so that no large seller can dominate it.
    With fewer than ``min_peers`` peers, no market adjustment is applied.

    ``shift_score`` is the shift in standard errors, and ``is_anomalous`` is true when its absolute
    value reaches the threshold. To be scored or count as a peer, a seller needs ``min_sales`` sales
    of the same products in each period; with fewer, the score is null and the flag is false.
    """
    seller_products = materialize(
        _aggregate_seller_products(audited, run_at, recent_days)
    )
    has_min_sales = f"least(usual_sales, recent_sales) >= {max(min_sales, 2)}"
    weight = "usual_sales * recent_sales / (usual_sales + recent_sales)"
    weighted = assign(
        _with_market_shift(seller_products, has_min_sales, min_peers), weight=weight
    )
    agg_exprs = columns(
        usual_sales="sum(usual_sales)",
        recent_sales="sum(recent_sales)",
        usual_level="try_divide(sum(usual_total), sum(usual_sales))",
        recent_level="try_divide(sum(recent_total), sum(recent_sales))",
        own_shift="sum(weight * (shift - market_shift))",
        weight="sum(weight)",
        variance=_apply_variance_floor("try_divide(sum(squares), sum(freedom))"),
        market_variance="sum(weight * weight * market_variance)",
    )
    score = "try_divide(own_shift, sqrt(weight * variance + market_variance))"
    seller_stats = weighted.groupBy("seller_id", "signal").agg(*agg_exprs)
    is_comparable = f"{has_min_sales} AND 2 * weight >= {min_sales}"
    return assign(seller_stats, score=f"IF({is_comparable}, {score}, NULL)").selectExpr(
        "seller_id",
        "signal",
        "usual_sales",
        "recent_sales",
        "usual_level",
        "recent_level",
        "score AS shift_score",
        f"coalesce(abs(score) >= {threshold}, false) AS is_anomalous",
    )


def _aggregate_seller_products(
    audited: DataFrame, run_at: datetime, recent_days: int
) -> DataFrame:
    """Compute per-period counts and variances, and the ``shift``, by seller, product and signal."""
    stack_args = ", ".join(
        f"{quoted(name)}, {value}, CAST({explained} AS double)"
        for name, (value, explained, _) in SIGNALS.items()
    )
    clean_sales = audited.filter(
        f"leakage_type IS NULL AND created_at <= {timestamp_literal(run_at)}"
    )
    signal_values = clean_sales.selectExpr(
        "seller_id",
        *RULE_KEY,
        f"created_at >= {timestamp_literal(run_at - timedelta(days=recent_days))} AS is_recent",
        f"stack({len(SIGNALS)}, {stack_args}) AS (signal, value, explained)",
    ).filter("value IS NOT NULL")
    residuals = assign(
        signal_values,
        has_rate="explained IS NOT NULL",
        rest="value - coalesce(explained, 0)",
    )

    agg_exprs = {}
    for period, in_period in {"usual": "NOT is_recent", "recent": "is_recent"}.items():
        agg_exprs[f"{period}_sales"] = f"count_if({in_period})"
        agg_exprs[f"{period}_total"] = f"sum(value) FILTER (WHERE {in_period})"
        agg_exprs[f"{period}_rest"] = f"avg(rest) FILTER (WHERE {in_period})"
        agg_exprs[f"{period}_variance"] = (
            f"coalesce(var_pop(rest) FILTER (WHERE {in_period}), 0)"
        )
    return assign(
        residuals.groupBy("seller_id", *_MARKET_KEY).agg(*columns(**agg_exprs)),
        shift="recent_rest - usual_rest",
        squares="usual_sales * usual_variance + recent_sales * recent_variance",
        freedom="greatest(usual_sales - 1, 0) + greatest(recent_sales - 1, 0)",
    )


def _with_market_shift(
    seller_products: DataFrame, is_eligible: str, min_peers: int
) -> DataFrame:
    """Add the leave-one-out median shift of the product's eligible sellers, and its variance.

    Excluding one seller moves the median by at most one rank, so at most the three middle shifts
    of each market need to be joined back, however many sellers it has.
    """
    variance = _apply_variance_floor("squares / freedom")
    eligible = assign(
        seller_products.filter(is_eligible),
        noise=f"{variance} * (1 / usual_sales + 1 / recent_sales)",
    )
    ranked = with_row_number(eligible, _MARKET_KEY, ["shift", "seller_id"], "rank")
    market_stats = eligible.groupBy(*_MARKET_KEY).agg(
        *columns(n_voters="count(*)", mean_noise="avg(noise)")
    )
    middle_rows = ranked.join(
        repartition_for_skew_join(market_stats), _MARKET_KEY
    ).filter("abs(2 * rank - n_voters - 1) <= 2")
    median_candidates = middle_rows.groupBy(*market_stats.columns).agg(
        *columns(middle="map_from_entries(collect_list(struct(rank, shift)))")
    )

    def peer_shift_expr(position: str) -> str:
        return f"middle[{position} + IF(rank <= {position}, 1, 0)]"

    all_sellers = ranked.unionByName(
        seller_products.filter(f"NOT {is_eligible}"), allowMissingColumns=True
    )
    joined = all_sellers.join(
        repartition_for_skew_join(median_candidates), _MARKET_KEY, "left"
    )
    median = f"({peer_shift_expr('(peers + 1) DIV 2')} + {peer_shift_expr('peers DIV 2 + 1')}) / 2"
    return assign(
        assign(joined, peers="n_voters - IF(rank IS NULL, 0, 1)"),
        market_shift=f"IF(peers >= {max(min_peers, 1)}, {median}, 0)",
        market_variance=f"IF(peers >= {max(min_peers, 1)}, pi() / 2 * mean_noise / peers, 0)",
    )


def _apply_variance_floor(variance: str) -> str:
    stddev_floor = case_when(
        (f"signal = {quoted(name)}", f"{min_stddev}D")
        for name, (*_, min_stddev) in SIGNALS.items()
    )
    return f"greatest({variance}, pow({stddev_floor}, 2))"
