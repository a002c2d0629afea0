"""Tests for scoring and the two learners against pure Python reference implementations."""

import itertools
import math
import random
import weakref
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trial_settings
from hypothesis import strategies as st
from churnmill.models.batches import Forest
from churnmill.models.ensemble import Input, Node, SignatureMismatch, TreeModel
from churnmill.models.loading import model_batches
from churnmill.models.scoring import explain, score
from churnmill.operators.encoding import ColumnRoles
from churnmill.plans import scoring
from churnmill.sources.datasets import read_table
from tests.plans import get_physical_plan

SCHEMA = "id int, months int, charge double, plan string, churn string"
ROLES = ColumnRoles(numeric=["months", "charge"], categorical=["plan"])


@pytest.fixture(scope="module")
def customers():
    """Generate synthetic customers whose churn depends on every feature, including whether the plan is null."""
    rng = random.Random(2)
    rows = []
    for customer_id in range(400):
        months = rng.randrange(20)
        charge = rng.choice([None, math.nan, *range(10, 30)])
        plan = rng.choice([None, "", "basic", "plus"])
        churn_prob = (
            0.1 + 0.4 * (months < 6) + 0.3 * (plan is None) + 0.2 * ((charge or 0) > 24)
        )
        rows.append(
            (
                customer_id,
                months,
                charge and float(charge),
                plan,
                "Yes" if rng.random() < churn_prob else "No",
            )
        )
    return rows


def reference_boosting_margins(customers, settings):
    """Return the margins of boosted trees grown leaf-wise with an exhaustive split search."""
    finite_charges = [
        charge
        for _, _, charge, _, _ in customers
        if charge is not None and math.isfinite(charge)
    ]
    mean_charge = sum(finite_charges) / len(finite_charges)
    rows = [
        (months, charge if charge in finite_charges else mean_charge, plan)
        for _, months, charge, plan, _ in customers
    ]
    labels = [row[-1] == "Yes" for row in customers]
    predicates = [
        lambda row, c=c, x=x: row[c] <= x
        for c in (0, 1)
        for x in sorted({row[c] for row in rows})
    ]
    predicates += [
        lambda row, plan=plan: row[2] == plan for plan in ("", "basic", "plus")
    ]
    margins = [math.log(sum(labels) / (len(labels) - sum(labels)))] * len(rows)

    def regularized_grad_hess(indices):
        probs_and_labels = [
            (1 / (1 + math.exp(-margins[i])), labels[i]) for i in indices
        ]
        gradient = sum(p - y for p, y in probs_and_labels)
        l1_gradient = math.copysign(
            max(abs(gradient) - settings.lambda_l1, 0), gradient
        )
        return (
            l1_gradient,
            sum(p * (1 - p) for p, _ in probs_and_labels) + settings.lambda_l2,
        )

    def leaf_output(indices, parent_output=None):
        gradient, hessian = regularized_grad_hess(indices)
        weight = len(indices) / settings.path_smooth
        return (
            -gradient / hessian
            if parent_output is None
            else (-gradient / hessian * weight + parent_output) / (weight + 1)
        )

    def leaf_gain(indices, value):
        gradient, hessian = regularized_grad_hess(indices)
        return -(2 * gradient * value + hessian * value**2)

    def find_best_split(leaf):
        indices, value, depth = leaf
        candidates = [(0, leaf, None)]
        for predicate in predicates if depth < settings.max_depth else ():
            branches = [
                [i for i in indices if predicate(rows[i]) == outcome]
                for outcome in (True, False)
            ]
            if min(map(len, branches)) >= settings.min_child_samples:
                children = [
                    (branch, leaf_output(branch, value), depth + 1)
                    for branch in branches
                ]
                candidates.append(
                    (
                        sum(leaf_gain(*child[:2]) for child in children)
                        - leaf_gain(indices, value),
                        leaf,
                        children,
                    )
                )
        return max(candidates, key=lambda candidate: candidate[0])

    for _ in range(settings.n_estimators):
        leaves = [(range(len(rows)), leaf_output(range(len(rows))), 0)]
        while len(leaves) < settings.num_leaves:
            _, leaf, children = max(
                map(find_best_split, leaves), key=lambda candidate: candidate[0]
            )
            if children is None:
                break
            leaves = [other for other in leaves if other is not leaf] + children
        for indices, value, _ in leaves:
            for i in indices:
                margins[i] += settings.learning_rate * value
    return margins


def test_backtest_releases_each_model_batch(spark, awkward_dir, monkeypatch):
    model_refs = []

    def spy_model_batches(saved_models):
        for batch in model_batches(saved_models):
            assert sum(ref() is not None for ref in model_refs) <= 1
            model_refs.extend(map(weakref.ref, batch.values()))
            yield batch

    monkeypatch.setattr("churnmill.models.loading._NODES_PER_FETCH", 1)
    monkeypatch.setattr(scoring, "model_batches", spy_model_batches)
    counts_df = scoring.backtest(
        *(
            read_table(spark, awkward_dir, name)
            for name in ("saved_models", "training_versions")
        )
    )
    assert (
        "Python" not in get_physical_plan(counts_df)
        and counts_df.select("run_id").distinct().count() == 3
    )


def test_score_follows_tree_traversal_rules(frame):
    nodes = [
        Node(0, 0, "charge", threshold=5.0, yes_node=7, no_node=3),
        Node(0, 7, leaf_value=1.0),
        Node(0, 3, leaf_value=-1.0),
        Node(1, 0, "plan", category="plus", yes_node=1, no_node=2),
        Node(1, 1, leaf_value=-2000.0),
        Node(1, 2, leaf_value=0.0),
    ]
    model = TreeModel(
        1.0, [Input("charge", "double", 4.0), Input("plan", "string")], nodes
    )
    df = frame(
        "charge double, plan string",
        (5.0, None),
        (5.5, "Plus"),
        (math.inf, "new"),
        (None, ""),
        (1.0, "plus"),
    )
    positive = (1 / (1 + math.exp(-2)), "Yes")
    scored_df = score(df, model)
    assert [row[2:] for row in scored_df.collect()] == [
        positive,
        (0.5, "No"),
        positive,
        positive,
        (0, "No"),
    ]
    plan = get_physical_plan(scored_df.filter("probability > 0.1"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@given(
    st.lists(st.sampled_from([0, 1, 2, 7, 12, 30, 150]), max_size=20),
    st.integers(1, 200),
    st.integers(0),
)
@trial_settings(deadline=None)
def test_bit_vector_traversal_matches_row_wise_margins_exactly(
    split_counts, row_count, seed
):
    rng, trees = random.Random(seed), []
    for split_count in split_counts:
        leaves, splits, is_unbalanced = [0], {}, rng.random() < 0.3
        for yes_node in range(1, 2 * split_count, 2):
            node = leaves.pop(
                rng.randrange(
                    -min(2, len(leaves)) if is_unbalanced else -len(leaves), 0
                )
            )
            splits[node] = (
                (rng.randrange(3), rng.random() < 0.5, rng.randrange(5)),
                yes_node,
                yes_node + 1,
            )
            leaves += [yes_node, yes_node + 1]
        trees.append(
            (splits, np.array([rng.gauss() for _ in range(2 * split_count + 1)]))
        )
    rows = [rng.choices(range(5), k=3) for _ in range(row_count)]

    def leaf_value(row, splits, values):
        node = 0
        while node in splits:
            (column, is_threshold, split_value), yes_node, no_node = splits[node]
            node = (
                yes_node
                if (
                    row[column] <= split_value
                    if is_threshold
                    else row[column] == split_value
                )
                else no_node
            )
        return values[node]

    forest = Forest(
        0.25,
        [
            ([(node, *rest) for node, rest in reversed(s.items())], values)
            for s, values in trees
        ],
    )
    stages = [
        margins.copy() for margins in forest.staged_margins(np.array(rows, float).T)
    ]
    assert np.transpose(stages).tolist() == [
        list(
            itertools.accumulate(
                (leaf_value(row, *tree) for tree in trees), initial=0.25
            )
        )
        for row in rows
    ]


def test_high_cardinality_categories_use_lookup_instead_of_linear_search(spark):
    category_count = 3000
    stumps = [
        node
        for n in range(category_count)
        for node in (
            Node(n, 0, "x", None, f"é{n}", 1, 2),
            Node(n, 1, leaf_value=n / category_count),
            Node(n, 2, leaf_value=0.0),
        )
    ]
    df = spark.range(-1, category_count + 9, 8, 1).selectExpr(
        "id", "if(id < 0, NULL, concat('é', id)) AS x"
    )
    scored_df = score(df, TreeModel(0.0, [Input("x", "string")], stumps))
    assert "array_position" not in get_physical_plan(scored_df)
    assert all(
        p
        == pytest.approx(
            1 / (1 + math.exp(-n * (0 <= n < category_count) / category_count))
        )
        for n, _, p, _ in scored_df.collect()
    )


def test_score_handles_very_deep_tree(spark):
    depth = 9000
    split_nodes = [
        Node(0, n, "id", threshold=float(n), yes_node=depth + 1 + n, no_node=n + 1)
        for n in range(depth)
    ]
    leaves = [Node(0, depth + n, leaf_value=(n - 1) / depth) for n in range(depth + 1)]
    scored_df = score(
        spark.range(0, depth, 997, 1),
        TreeModel(0.0, [Input("id", "bigint", 0.0)], split_nodes + leaves),
    )
    assert all(
        p == pytest.approx(1 / (1 + math.exp(-n / depth)))
        for n, p, _ in scored_df.collect()
    )


def test_signature_check_allows_only_int_widening(frame):
    model = TreeModel(0.0, [Input("a", "double", 0.0), Input("b", "string")], [])
    model.check_signature(frame("extra int, b string, a int"))
    for schema in ("a bigint, b string", "a double", "a double, B string"):
        with pytest.raises(SignatureMismatch):
            model.check_signature(frame(schema))


def test_models_are_fetched_in_bounded_batches(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("churnmill.models.loading._NODES_PER_FETCH", 1)
    batches = list(model_batches(read_table(spark, awkward_dir, "saved_models")))
    assert len(batches) > 1 and sorted(
        run_id for batch in batches for run_id in batch
    ) == [1, 2, 3]
