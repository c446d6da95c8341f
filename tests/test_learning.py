"""Tests for the ML models: holdout accuracy, target leakage, and scoring with a saved model."""

from collections import defaultdict
from statistics import fmean

import pytest

from tests.support.archives import Archive, hour, row
from tests.support.compare import assert_same_rows, fetch_sql_rows
from tiffin.learning import breach_risk, delivery_time
from tiffin.learning.regression import Regression
from tiffin.model.registry import AGENTS, DRIVERS, ORDERS, REASONS, RESTAURANTS, TICKETS
from tiffin.plans.forecasts.queries import (
    delivery_delay_attribution,
    predict_delivery_minutes,
    predict_ticket_sla_breach,
)
from tiffin.sources.raw import RawTables

NEW_ORDERS = "order_date IN (SELECT DISTINCT order_date FROM accepted_orders ORDER BY 1 DESC LIMIT 3)"
NEW_TICKETS = "created_at::DATE IN (SELECT DISTINCT created_at::DATE FROM accepted_tickets ORDER BY 1 DESC LIMIT 4)"


def test_delay_effects_satisfy_ridge_normal_equations(spark, on_every_archive):
    def check_residuals(data_dir):
        effects = {
            tuple(effect[:2]): effect
            for effect in delivery_delay_attribution(spark, data_dir).collect()
        }
        orders_sql = "SELECT restaurant_id, driver_id, duration - avg(duration) OVER () FROM accepted_orders"
        residuals = defaultdict(list)
        for restaurant_id, driver_id, centered_duration in fetch_sql_rows(
            data_dir, orders_sql
        ):
            entities = [("restaurant", restaurant_id), ("driver", driver_id)]
            for entity in entities:
                residuals[entity].append(
                    centered_duration
                    - sum(effects[key].effect_minutes for key in entities)
                )
        assert effects.keys() == residuals.keys()
        for entity, entity_residuals in residuals.items():
            assert effects[entity].orders == len(entity_residuals)
            assert (
                abs(sum(entity_residuals) - 10 * effects[entity].effect_minutes)
                / (len(entity_residuals) + 10)
                <= 0.01
            )

    on_every_archive(check_residuals)


def test_delivery_predictions_beat_median_baseline_and_match_saved_model(
    spark, sample_dir, tmp_path
):
    predictions = predict_delivery_minutes(
        spark, sample_dir, str(tmp_path / "model")
    ).collect()
    [(median,)] = fetch_sql_rows(
        sample_dir,
        f"SELECT median(duration) FROM accepted_orders WHERE NOT {NEW_ORDERS}",
    )
    mae = fmean(
        abs(order.actual_minutes - order.predicted_minutes) for order in predictions
    )
    assert mae <= 0.85 * fmean(
        abs(order.actual_minutes - median) for order in predictions
    )

    raw = RawTables(spark, sample_dir)
    new_orders_df = raw.accepted(ORDERS).filter("order_created_at >= '2026-02-08'")
    features_df = delivery_time.build_order_features(
        new_orders_df, raw.clean(RESTAURANTS), raw.clean(DRIVERS)
    )
    rescored = delivery_time.score(
        Regression.load(spark, str(tmp_path / "model")),
        features_df.drop("actual_minutes"),
    )
    rescored = {order.order_id: order.predicted_minutes for order in rescored.collect()}
    original_scores = {order.order_id: order.predicted_minutes for order in predictions}
    assert rescored and rescored == pytest.approx(
        {order_id: original_scores[order_id] for order_id in rescored}
    )


def test_breach_risk_scores_meet_auc_threshold_and_match_saved_model(
    spark, sample_dir, tmp_path
):
    predictions = predict_ticket_sla_breach(
        spark, sample_dir, str(tmp_path / "model")
    ).collect()
    positive_scores, negative_scores = (
        [ticket.breach_risk for ticket in predictions if ticket.breached == label]
        for label in (True, False)
    )
    assert (
        fmean(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        >= 0.75
    )

    raw = RawTables(spark, sample_dir)
    features_df = breach_risk.build_ticket_features(
        raw.accepted(TICKETS), raw.clean(AGENTS), raw.clean(REASONS)
    )
    model = Regression.load(spark, str(tmp_path / "model"))
    rescored = breach_risk.score(model, features_df.drop("actual_minutes", "breached"))
    rescored = dict(rescored.select("ticket_id", "breach_risk").collect())
    assert [ticket.breach_risk for ticket in predictions] == pytest.approx(
        [rescored[ticket.ticket_id] for ticket in predictions]
    )


def test_breach_risk_scores_are_independent_of_holdout_labels(spark, tmp_path):
    def predict_risks(holdout_minutes: int):
        tickets = [
            row(
                "tickets",
                hour(day_num, 10),
                ticket_id=f"t{day_num}-{agent_id}",
                agent_id=agent_id,
                created_at=f"2026-03-0{day_num} 10:00:00",
                sla_resolve_due_at=f"2026-03-0{day_num} 10:15:00",
                resolved_at=f"2026-03-0{day_num} 10:{holdout_minutes if day_num > 3 else 10 * agent_id}:00",
            )
            for day_num in range(1, 8)
            for agent_id in (1, 2, 5)
        ]
        archive = Archive(tmp_path / str(holdout_minutes)).add(tickets=tickets)
        return predict_ticket_sla_breach(spark, archive.path).drop("breached")

    assert_same_rows(predict_risks(11), predict_risks(59))


def test_all_holdout_rows_are_scored_including_edge_cases(spark, awkward_dir):
    orders_df = predict_delivery_minutes(spark, awkward_dir).filter(
        "abs(predicted_minutes) < 1000"
    )
    expected_sql = f"SELECT order_id, duration FROM accepted_orders WHERE {NEW_ORDERS}"
    assert_same_rows(
        orders_df.drop("predicted_minutes"), fetch_sql_rows(awkward_dir, expected_sql)
    )

    tickets_df = predict_ticket_sla_breach(spark, awkward_dir).filter(
        "breach_risk BETWEEN 0 AND 1"
    )
    expected_sql = f"SELECT ticket_id, resolved_at > sla_resolve_due_at FROM accepted_tickets WHERE {NEW_TICKETS}"
    assert_same_rows(
        tickets_df.drop("breach_risk"), fetch_sql_rows(awkward_dir, expected_sql)
    )


def test_prediction_falls_back_to_promised_minutes_without_training_data(
    spark, archive
):
    archive.add(orders=[row("orders", hour(1, 10))])
    assert_same_rows(predict_delivery_minutes(spark, archive.path), [("o1", 30, 45.0)])


def test_delivery_predictions_are_independent_of_holdout_labels(spark, tmp_path):
    def predict_minutes(holdout_minutes: int):
        orders = [
            row(
                "orders",
                hour(day_num, 10),
                order_id=f"o{day_num}-{restaurant_id}",
                restaurant_id=restaurant_id,
                order_created_at=f"2026-03-0{day_num} 10:00:00",
                delivered_at=f"2026-03-0{day_num} 10:{holdout_minutes if day_num > 3 else 10 * restaurant_id}:00",
            )
            for day_num in range(1, 7)
            for restaurant_id in (1, 2, 5)
        ]
        archive = Archive(tmp_path / str(holdout_minutes)).add(orders=orders)
        return predict_delivery_minutes(spark, archive.path).drop("actual_minutes")

    assert_same_rows(predict_minutes(11), predict_minutes(59))
