"""Test stored model scoring, inspection and leaf refresh against a reference tree traversal."""

import math
import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import assume, given, settings, strategies
from pyspark import Broadcast
from pyspark.sql.functions import desc

from buyerlens.operators.ensembles import MAX_COMPILED_BYTES, Ensembles
from buyerlens.operators.model_analysis import compute_permutation_errors
from buyerlens.operators.tree_arrays import evaluate_batch
from buyerlens.operators.tree_masks import compile_trees
from buyerlens.plans.scoring.inspection import permutation_importance
from buyerlens.plans.scoring.maintenance import refresh_leaf_values
from buyerlens.plans.scoring.serving import score_daily_snapshots
from buyerlens.settings import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES
from buyerlens.sources.tables import read_table, create_local_table
from buyerlens.statements import load_sql_statements
from tests.odd_tables import (
    FEATURE_VALUES,
    SCHEMAS,
    october,
    make_malformed_trees,
    make_snapshot,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    column,
    get_file_mtimes,
    group_rows,
    reference_margin,
    node_value,
    select_fields,
    trace_decision_path,
    query,
    to_records,
    read_stored_rows,
    get_model_trees,
)

OUTPUT_KINDS = ("margin", "running_margins", "credits", "stops")
PROFILE_SCHEMA = "age_range string, gender string, tenure_months int, visits_30d int, spend_30d double"


def make_edge_case_profiles(rng: random.Random, count: int) -> list[dict]:
    return [
        {name: rng.choice(FEATURE_VALUES[name]) for name in FEATURES}
        for _ in range(count)
    ]


def score_by_traversal(trees: dict, profile: dict) -> dict:
    paths = [trace_decision_path(tree, profile) for tree in trees.values()]
    contributions = dict.fromkeys([*FEATURES, None], 0.0)
    for path in paths:
        for parent, child in pairwise(path):
            contributions[parent["feature"]] += node_value(child) - node_value(parent)
    return {
        "margin": reference_margin(trees, profile),
        "running_margins": list(
            accumulate(node_value(path[-1]) if path else 0 for path in paths)
        ),
        "credits": list(contributions.values()) if trees else [],
        "stops": [path[-1]["node_no"] if path else -1 for path in paths],
    }


def assert_masks_match_traversal(
    nodes: list[dict], profiles: list[dict], compiled
) -> None:
    columns = [
        (
            pa.array(column(profiles, name), pa.string()).fill_null("unknown")
            if name in TEXT_FEATURES
            else pa.array(
                column(profiles, name), pa.float64(), from_pandas=True
            ).fill_null(0)
        )
        for name in FEATURES
    ]
    expected = [
        score_by_traversal(get_model_trees(nodes, 0), profile) for profile in profiles
    ]
    for output_kind in OUTPUT_KINDS:
        actual = evaluate_batch(
            {0: compiled}, output_kind, pa.array([0] * len(profiles)), columns
        )
        assert actual.flatten().to_pylist() == pytest.approx(
            np.ravel(column(expected, output_kind))
        )


def compile_from_nodes(nodes: list[dict]):
    table = pa.Table.from_pylist(nodes, pa.schema(SCHEMAS["model_nodes"]))
    table_with_values = table.append_column(
        "value", pa.array(map(node_value, nodes), pa.float64())
    )
    return compile_trees(table_with_values, FEATURES, TEXT_FEATURES)


def load_selected_models(
    data_dir: str, category: str, model_day: str
) -> dict[int, dict]:
    models_sql = (
        f"FROM saved_models WHERE category = '{category}' AND model_day = '{model_day}'"
    )
    nodes = query(
        data_dir, f"FROM model_nodes WHERE model_id IN (SELECT model_id {models_sql})"
    )
    return {
        row["model_id"]: get_model_trees(nodes, row["model_id"])
        for row in query(data_dir, models_sql)
    }


def load_labeled_rows(data_dir: str, category: str, start_date: str) -> list[dict]:
    return query(
        data_dir,
        f"SELECT {', '.join(FEATURES)}, label_{category} AS label FROM profile_snapshots "
        f"WHERE grass_region = 'TW' AND grass_date BETWEEN '{start_date}' AND '2020-10-31' "
        f"AND label_{category} IN (0, 1)",
    )


class TestMasks:
    @settings(max_examples=150, deadline=None, database=None, derandomize=True)
    @given(strategies.integers())
    def test_matches_traversal_on_random_malformed_trees(self, seed):
        rng = random.Random(seed)
        nodes = make_malformed_trees(rng, model_id=0)
        compiled = compile_from_nodes(nodes)
        assume(compiled)
        assert_masks_match_traversal(nodes, make_edge_case_profiles(rng, 30), compiled)

    def test_matches_traversal_when_leaf_count_exceeds_word_size(self):
        nodes = [
            dict(
                model_id=0,
                tree_no=tree_no,
                node_no=node_no,
                tree_weight=0.1,
                prediction=node_no,
            )
            | dict(
                feature="spend_30d" if depth < 8 else None,
                threshold=(offset + 0.5) / 2**depth,
            )
            | dict(left_no=2 * node_no + 1, right_no=2 * node_no + 2)
            for tree_no in range(3)
            for depth in range(9 - tree_no)
            for offset, node_no in enumerate(range(2**depth - 1, 2 ** (depth + 1) - 1))
        ]
        profiles = [
            dict.fromkeys(FEATURES) | {"spend_30d": n / 512} for n in range(513)
        ]
        assert_masks_match_traversal(nodes, profiles, compile_from_nodes(nodes))


@pytest.fixture
def live_broadcasts(spark, monkeypatch):
    """Record the number of live Python broadcast variables after each one is created."""
    active, counts = set(), []
    create = spark.sparkContext.broadcast
    destroy = Broadcast.destroy

    def spy_broadcast(value):
        active.add(bc := create(value))
        counts.append(len(active))
        return bc

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    monkeypatch.setattr(
        Broadcast, "destroy", lambda bc: (active.remove(bc), destroy(bc))
    )
    return counts


@pytest.mark.parametrize(
    ("max_bytes", "n_broadcasts"), [(MAX_COMPILED_BYTES, 1), (300_000, 3), (1, None)]
)
def test_scores_are_independent_of_broadcast_size_limit(
    spark, odd_dir, live_broadcasts, max_bytes, n_broadcasts
):
    models_df = read_table(spark, odd_dir, "saved_models").selectExpr(
        "model_id", "'any' AS category"
    )
    ensembles = Ensembles(
        models_df, read_table(spark, odd_dir, "model_nodes"), max_bytes=max_bytes
    )
    profiles = [
        ("any", *profile.values())
        for profile in make_edge_case_profiles(random.Random(2), 25)
    ] * 2
    paired_df = ensembles.pair(
        create_local_table(spark, profiles, f"category string, {PROFILE_SCHEMA}")
    )
    if n_broadcasts:
        ensembles.with_stops(paired_df)
        assert live_broadcasts == [1] * n_broadcasts

    nodes = query(odd_dir, "FROM model_nodes")
    trees = {
        model.model_id: get_model_trees(nodes, model.model_id)
        for model in models_df.collect()
    }
    for output_kind in OUTPUT_KINDS:
        actual = to_records(getattr(ensembles, f"with_{output_kind}")(paired_df))
        assert len(actual) == len(profiles) * len(trees)
        for row in actual:
            expected = score_by_traversal(trees[row["model_id"]], row)[output_kind]
            assert row[output_kind] == pytest.approx(expected, abs=1e-8)


def test_rescoring_a_day_does_not_rewrite_other_partitions(spark, odd_dir, tmp_path):
    initial_scores = to_records(
        score_daily_snapshots(spark, odd_dir, output=str(tmp_path))
    )
    earlier_partition = tmp_path / "category=category1" / "grass_date=2020-11-01"
    mtimes_before = get_file_mtimes(earlier_partition)
    rescored_df = score_daily_snapshots(
        spark, odd_dir, after=october(33), output=str(tmp_path)
    )
    assert_same_rows(to_records(rescored_df), initial_scores)
    assert mtimes_before and get_file_mtimes(earlier_partition) == mtimes_before


def test_daily_scoring_keeps_one_broadcast_alive_at_a_time(
    spark, odd_dir, live_broadcasts
):
    scores = to_records(score_daily_snapshots(spark, odd_dir, max_model_bytes=150_000))
    assert len(live_broadcasts) > 1 and set(live_broadcasts) == {1}
    assert_same_rows(
        scores, query(odd_dir, load_sql_statements()["score_daily_snapshots"])
    )


def test_rejects_model_that_splits_on_excluded_feature(spark, odd_dir):
    with pytest.raises(ValueError, match="tests spend_30d"):
        score_daily_snapshots(spark, odd_dir, features=FEATURES[:-1])


class TestLeafRefresh:
    def boosted_again(self, model_id: int, trees: dict, rows: list[dict]):
        signed_labels = 2 * np.array(column(rows, "label")) - 1
        margins = np.zeros(len(rows))
        for i, (tree_no, tree) in enumerate(trees.items()):
            targets = (
                4 * signed_labels / (1 + np.exp(2 * signed_labels * margins))
                if i
                else signed_labels
            )
            leaf_ids = np.array(
                [score_by_traversal({tree_no: tree}, row)["stops"][0] for row in rows]
            )
            for node_no in set(leaf_ids.tolist()) - {-1}:
                in_leaf = leaf_ids == node_no
                prediction = float(targets[in_leaf].mean())
                margins[in_leaf] += tree[node_no]["tree_weight"] * prediction
                key = dict(model_id=model_id, tree_no=tree_no, node_no=node_no)
                yield key | dict(n_rows=int(in_leaf.sum()), new_prediction=prediction)

    @pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
    def test_matches_reference_boosting(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        rows = load_labeled_rows(data_dir, "category1", "2020-10-22")
        models = load_selected_models(data_dir, "category1", "2020-10-22").items()
        expected = [
            leaf for model in models for leaf in self.boosted_again(*model, rows)
        ]
        assert_same_rows(to_records(refresh_leaf_values(spark, data_dir)), expected)

    def test_refreshed_copy_differs_only_in_reached_leaves(
        self, spark, odd_dir, tmp_path
    ):
        key_cols = "model_id", "tree_no", "node_no"
        leaves = group_rows(
            to_records(refresh_leaf_values(spark, odd_dir, output=str(tmp_path))),
            *key_cols,
        )
        editions = group_rows(read_stored_rows(tmp_path), "edition")
        nodes = query(odd_dir, "FROM model_nodes WHERE model_id IN (0, 1)")
        assert_same_rows(select_fields(editions["original"], *nodes[0]), nodes)
        for node in nodes:
            for leaf in leaves[tuple(node[name] for name in key_cols)]:
                node["prediction"] = leaf["new_prediction"]
        assert_same_rows(select_fields(editions["refreshed"], *nodes[0]), nodes)


class TestPermutationImportance:
    def brier(self, trees: dict, rows: list[dict]) -> float:
        probabilities = [
            1 / (1 + math.exp(-2 * reference_margin(trees, row))) for row in rows
        ]
        return float(np.mean((np.array(probabilities) - column(rows, "label")) ** 2))

    def mean_over_all_permutations(
        self, trees: dict, rows: list[dict], feature: str
    ) -> float:
        """Return the expected Brier score when the feature is randomly permuted.

        Each row is equally likely to receive any row's value, so values are weighted by frequency.
        """
        value_groups = group_rows(
            [{"text": repr(row[feature])} | row for row in rows], "text"
        ).values()
        values = [group[0][feature] for group in value_groups]
        errors = [
            self.brier(trees, [row | {feature: value} for row in rows])
            for value in values
        ]
        return float(np.average(errors, weights=list(map(len, value_groups))))

    @pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
    def test_matches_mean_over_all_permutations(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        rows = load_labeled_rows(data_dir, "category2", "2020-10-31")
        models = load_selected_models(data_dir, "category2", "2020-10-29")
        result = group_rows(
            to_records(permutation_importance(spark, data_dir)), "model_id", "feature"
        )
        assert set(result) == {
            (model_id, name) for model_id in models for name in FEATURES
        }
        for (model_id, feature), (row,) in result.items():
            assert row["brier"] == pytest.approx(self.brier(models[model_id], rows))
            expected = self.mean_over_all_permutations(models[model_id], rows, feature)
            assert row["shuffled_brier"] == pytest.approx(expected)
            assert models[model_id] or row["shuffled_brier"] == row["brier"]

    @pytest.mark.parametrize("n_rows", [400, 3200])
    def test_confident_parity_model_has_shuffled_brier_of_one_half(
        self, spark, tmp_path, n_rows
    ):
        base_node = dict(model_id=0, tree_no=0, tree_weight=1.0, threshold=0.5)
        nodes = [
            base_node
            | dict(
                node_no=heap_index - 1,
                left_no=2 * heap_index - 1,
                right_no=2 * heap_index,
            )
            | dict(feature=[*NUMERIC_FEATURES, None][heap_index.bit_length() - 1])
            | dict(prediction=-5.0 if heap_index.bit_count() % 2 else 5.0)
            for heap_index in range(1, 16)
        ]
        bit_vectors = [[i >> bit & 1 for bit in range(3)] for i in range(n_rows)]
        rows = [
            make_snapshot(
                31, label_category2=sum(bits) % 2, **dict(zip(NUMERIC_FEATURES, bits))
            )
            for bits in bit_vectors
        ]
        saved_models = [dict(model_id=0, category="category2", model_day=october(29))]
        tables = dict(
            profile_snapshots=rows, saved_models=saved_models, model_nodes=nodes
        )
        result_df = permutation_importance(spark, write_tables(tmp_path, tables))
        expected = dict.fromkeys(TEXT_FEATURES, 0) | dict.fromkeys(
            NUMERIC_FEATURES, 0.5
        )
        shuffled_brier = dict(result_df.select("feature", "shuffled_brier").collect())
        assert shuffled_brier == pytest.approx(expected, abs=1e-4)

    def test_identifies_most_important_feature_deterministically(
        self, spark, medium_dir
    ):
        sort_order = desc("shuffled_brier")
        first_df, second_df = (
            permutation_importance(spark, medium_dir).sort(sort_order) for _ in range(2)
        )
        rows = to_records(first_df)
        assert to_records(second_df) == rows
        assert rows[0]["feature"] == "spend_30d"
        assert rows[0]["shuffled_brier"] > rows[0]["brier"]

    @pytest.mark.parametrize(
        ("max_bytes", "n_scored"), [(MAX_COMPILED_BYTES, 12), (1, 12 * 25)]
    )
    def test_expands_rows_per_feature_value_only_above_broadcast_limit(
        self, spark, tmp_path, monkeypatch, max_bytes, n_scored
    ):
        nodes = [
            dict(model_id=0, tree_no=tree_no, tree_weight=0.1, threshold=tree_no + 0.5)
            | dict(node_no=node_no, left_no=2 * node_no + 1, right_no=2 * node_no + 2)
            | dict(feature=feature, prediction=(-1.3) ** node_no)
            for tree_no in range(11)
            for node_no, feature in enumerate(
                ["spend_30d", *["visits_30d"] * 2, *[None] * 4]
            )
        ]
        nodes_df = read_table(
            spark, write_tables(tmp_path, {"model_nodes": nodes}), "model_nodes"
        )
        models_df = create_local_table(
            spark, [(0, "a")], "model_id long, category string"
        )
        profiles = [("a", n % 2, None, None, 0, n, 5.0 * n % 12) for n in range(12)]
        examples_df = create_local_table(
            spark, profiles, f"category string, label int, {PROFILE_SCHEMA}"
        )
        row_counts = []
        with_margin = Ensembles.with_margin

        def spy_with_margin(ensembles, df, **kwargs):
            row_counts.append(df.count())
            return with_margin(ensembles, df, **kwargs)

        monkeypatch.setattr(Ensembles, "with_margin", spy_with_margin)
        result = to_records(
            compute_permutation_errors(
                examples_df, Ensembles(models_df, nodes_df, max_bytes=max_bytes)
            )
        )
        assert row_counts == [n_scored] and len(result) == len(FEATURES)
        trees = get_model_trees(nodes, 0)
        rows = to_records(examples_df)
        for row in result:
            expected = self.mean_over_all_permutations(trees, rows, row["feature"])
            assert row["shuffled_brier"] == pytest.approx(expected)
