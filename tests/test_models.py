"""Tests for model scores: holdout quality, determinism and absence of target leakage."""

import json
from datetime import datetime
from decimal import Decimal
from random import Random

import numpy as np
import pytest

from tests.rows import (
    DAY,
    NOW,
    make_finding,
    create_df,
    collect_sorted,
    make_pricing_rule,
    make_sale,
    write_tables,
)
from tillwatch.functions.expressions import assign
from tillwatch.models.leak_risk import score_sales
from tillwatch.models.rate_model import RateModel
from tillwatch.models.recovery_likelihood import score_findings
from tillwatch.models.seller_anomalies import detect_seller_shifts
from tillwatch.operators.commission import audit_commission
from tillwatch.plans import predictions
from tillwatch.sources.folders import read_table
from tillwatch.tables import FINDINGS, PARTNER_SALES, PRICING_RULES, RATE_HISTORY, SALES

CUTOFF = datetime(2025, 6, 1)


def area_under_roc(scores_df, score_col):
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly (ties count half)."""
    positives, negatives = (
        np.array(collect_sorted(scores_df.filter(c), score_col))
        for c in ("label", "NOT label")
    )
    return np.mean((positives > negatives.T) + (positives == negatives.T) / 2)


def read_quality_metrics(model_dir):
    return json.loads(max((model_dir / "quality").glob("*.json")).read_text())


@pytest.fixture(scope="module")
def risk(spark, example_dir, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("risk")
    return (
        predictions.leak_risk_scores(spark, example_dir, CUTOFF, str(model_dir)),
        model_dir,
    )


def test_risk_model_meets_holdout_auc_threshold_and_saves_metric(risk):
    scores_df, model_dir = risk
    auc = area_under_roc(scores_df, "risk_score")
    assert auc >= 0.70
    assert read_quality_metrics(model_dir)["area_under_roc"] == pytest.approx(
        auc, abs=0.001
    )
    assert scores_df.filter("(risk_score BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()


def test_risk_scores_are_independent_of_holdout_outcomes_and_row_order(
    spark, example_dir, tmp_path, risk
):
    is_holdout = f"coalesce(created_at >= '{CUTOFF}', true)"
    perturbed_df = assign(
        read_table(spark, example_dir, SALES).repartition(5),
        has_leakage=f"IF({is_holdout}, NOT has_leakage, has_leakage)",
        **{
            name: f"IF({is_holdout}, 0, {name})"
            for name in ("commission_amount", "net_to_seller")
        },
    )
    perturbed_scores = dict(
        collect_sorted(
            score_sales(perturbed_df, CUTOFF, str(tmp_path)), "id", "risk_score"
        )
    )
    assert perturbed_scores == pytest.approx(
        dict(collect_sorted(risk[0], "id", "risk_score")), abs=1e-9
    )


def test_saved_model_scores_without_retraining(spark, example_dir, monkeypatch, risk):
    scores_df, model_dir = risk
    monkeypatch.setattr(RateModel, "train", pytest.fail)
    rescored_df = predictions.leak_risk_scores(
        spark, example_dir, CUTOFF, str(model_dir)
    )
    assert collect_sorted(rescored_df) == collect_sorted(scores_df)


def test_single_class_or_empty_training_data_falls_back_to_base_rate(spark, tmp_path):
    training_sales = [
        make_sale(f"h{n}", created_at=CUTOFF - DAY, processed_at=NOW) for n in range(8)
    ]
    unseen_sale = make_sale(
        "new", seller_id="unseen", is_free_trial=None, created_at=None
    )
    for name, rows, rate in [("clean", training_sales, 0.1), ("none", [], 0.5)]:
        scores_df = score_sales(
            create_df(spark, SALES, [*rows, unseen_sale]), CUTOFF, str(tmp_path / name)
        )
        assert collect_sorted(scores_df) == [("new", None, pytest.approx(rate))]


def test_recovery_model_meets_holdout_auc_threshold_and_saves_metric(
    spark, example_dir, tmp_path
):
    scores_df = predictions.recovery_likelihood_scores(
        spark, example_dir, model_dir=str(tmp_path)
    )
    auc = area_under_roc(scores_df, "recovery_probability")
    assert auc >= 0.65
    assert read_quality_metrics(tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=0.001
    )
    for _, _, amount, probability, expected_recovery in scores_df.collect():
        assert 0 <= probability <= 1
        assert expected_recovery == pytest.approx(probability * float(amount))


def test_risk_scores_match_simulated_leakage_rates(spark, tmp_path):
    rng = Random(7)
    rates = {"careless": 0.6, "": 0.3, "careful": 0.05}
    training_sales = [
        make_sale(
            f"{seller}{n}",
            seller_id=seller,
            buyer_id=f"only once {seller}{n}",
            is_free_trial=rng.choice([None, False]),
            has_leakage=rng.random() < rate,
            created_at=CUTOFF - DAY,
            processed_at=NOW,
        )
        for seller, rate in rates.items()
        for n in range(1000)
    ]
    holdout_sales = [
        make_sale(seller, seller_id=seller, created_at=None) for seller in rates
    ]
    scores_df = score_sales(
        create_df(spark, SALES, training_sales + holdout_sales), CUTOFF, str(tmp_path)
    )
    assert dict(collect_sorted(scores_df, "id", "risk_score")) == pytest.approx(
        rates, abs=0.05
    )


def test_recovery_scores_cover_orphans_open_findings_and_unseen_types(spark, tmp_path):
    outcomes = {
        "pays": ["recovered"] * 9 + ["written_off"],
        "stalls": ["written_off"] * 10,
    }
    cases = [
        (sale_id, status)
        for sale_id, statuses in outcomes.items()
        for status in statuses * 20
    ]
    training_findings = [
        make_finding(
            finding_id, transaction_id=sale_id, status=status, created_at=CUTOFF - DAY
        )
        for finding_id, (sale_id, status) in enumerate(cases)
    ]
    findings_to_score = [
        make_finding(-3, transaction_id="pays", status=None, created_at=CUTOFF - DAY),
        make_finding(-2, "-4", transaction_id="gone", leakage_type=""),
        make_finding(-1, transaction_id="stalls", status="recovered", created_at=None),
    ]
    sales_df = create_df(
        spark, SALES, [make_sale(sale_id, seller_id=sale_id) for sale_id in outcomes]
    )
    scores_df = score_findings(
        create_df(spark, FINDINGS, training_findings + findings_to_score),
        sales_df,
        CUTOFF,
        str(tmp_path),
    )
    likely, orphan, unlikely = scores_df.orderBy("finding_id").collect()
    assert (likely.label, orphan.label, unlikely.label) == (None, None, True)
    assert likely.recovery_probability > 0.8 > orphan.recovery_probability > 0.1
    assert unlikely.recovery_probability < 0.1
    assert orphan.expected_recovery < 0


def compute_seller_shifts(spark, sales, rules=()):
    audited_df = audit_commission(
        create_df(spark, SALES, sales), create_df(spark, PRICING_RULES, rules), NOW
    )
    return detect_seller_shifts(audited_df, NOW)


def test_seller_shift_is_flagged_regardless_of_market_share(spark, many_slices):
    rng = Random(8)
    peer_sellers = {f"crowd{n}": (30, 0.1) for n in range(6)}
    markets = {
        "alone": {"sole": (30, 0.1)},
        "pair": {"giant": (900, 0.1), "neighbour": (20, 1)},
        "several": {"dominant": (900, 4), **{f"small{n}": (20, 1) for n in range(4)}},
        "falling": {**peer_sellers, "holdout": (30, 1)},
    }
    sales = [
        make_sale(
            gross=round(rng.uniform(900, 1100) * factor),
            commission="0",
            seller_id=seller,
            category=category,
            created_at=NOW - age_days * DAY,
        )
        for category, sellers in markets.items()
        for seller, (count, recent_factor) in sellers.items()
        for age_days, factor in [(60, 1), (1, recent_factor)] * count
    ]
    future_sale = make_sale(
        gross="90000", seller_id="small0", category="several", created_at=NOW + DAY
    )
    flagged_df = compute_seller_shifts(spark, sales + [future_sale] * 50).filter(
        "is_anomalous"
    )
    assert collect_sorted(flagged_df, "seller_id", "shift_score > 0") == [
        ("dominant", True),
        ("giant", False),
        ("holdout", True),
        ("sole", False),
    ]


def test_partner_following_new_list_rate_is_not_flagged(spark, tmp_path):
    rate_raised_at = NOW - 28 * DAY
    rate_history = [
        {
            **make_pricing_rule(base_take_rate=rate),
            "history_id": rate,
            "valid_from": valid_from,
        }
        for rate, valid_from in [(10, NOW - 99 * DAY), (15, rate_raised_at)]
    ]
    commissions = {
        ("follower", 60): 10,
        ("follower", 28): 15,
        ("payer", 60): 10,
        ("payer", 28): 25,
    }
    sales = [
        make_sale(commission=amount, seller_id=seller, created_at=NOW - age_days * DAY)
        for (seller, age_days), amount in commissions.items()
    ]
    input_dir = write_tables(
        tmp_path, {PARTNER_SALES: sales * 20, RATE_HISTORY: rate_history}
    )
    flagged_df = predictions.partner_seller_anomalies(spark, input_dir).filter(
        "is_anomalous"
    )
    assert collect_sorted(flagged_df, "seller_id", "signal") == [("payer", "take_rate")]


def test_only_sellers_deviating_from_market_trend_are_flagged(spark):
    """All prices double in the recent period, and three sellers have an additional shift."""
    rng, sales = Random(6), []
    for seller in [
        "cheaper",
        "codes",
        "overcharged",
        *(f"steady{n}" for n in range(40)),
    ]:
        for age_days in range(1, 81):
            is_recent = age_days <= 28
            scenario = seller if is_recent else None
            price = rng.randrange(200, 300) * (2 if is_recent else 1)
            price //= 3 if scenario == "cheaper" else 1
            rate = Decimal("0.18" if scenario == "overcharged" else "0.15")
            code = "X" if rng.random() < (0.9 if scenario == "codes" else 0.1) else None
            overrides = {
                "seller_id": seller,
                "discount_code": code,
                "created_at": NOW - age_days * DAY,
            }
            sales.append(make_sale(gross=price, commission=price * rate, **overrides))
    sales += [
        make_sale(seller_id="newcomer"),
        *[make_sale(seller_id="steady0", commission="0")] * 20,
    ]
    shifts_df = compute_seller_shifts(spark, sales, [make_pricing_rule()])
    assert collect_sorted(
        shifts_df.filter("is_anomalous"), "seller_id", "signal", "shift_score > 0"
    ) == [
        ("cheaper", "log_price", False),
        ("codes", "code_use", True),
        ("overcharged", "take_rate", True),
    ]
    assert set(
        collect_sorted(shifts_df.filter("seller_id = 'newcomer'"), "shift_score")
    ) == {(None,)}
