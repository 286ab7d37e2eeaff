"""Tests for validating saved models before serving."""

from datetime import datetime

from buyerlens.plans.scoring.maintenance import validate_saved_models
from tests.odd_tables import october, write_tables
from tests.support import assert_same_rows, column, query, read_stored_rows


def tree(
    tree_no: int, children: dict[int, tuple], leaves: list[int], **test
) -> list[dict]:
    base_node = dict(tree_no=tree_no, tree_weight=1.0, prediction=0.0, n_rows=1)
    test = dict(feature="spend_30d", threshold=1.0) | test
    split_nodes = [
        base_node | test | dict(node_no=n, left_no=left, right_no=right)
        for n, (left, right) in children.items()
    ]
    return split_nodes + [
        base_node | dict(node_no=leaf_no, left_no=-1, right_no=-1) for leaf_no in leaves
    ]


def make_stump(tree_no: int, **test) -> list[dict]:
    return tree(tree_no, {0: (1, 2)}, [1, 2], **test)


SKEWED_TREE = tree(
    0, {node: (node + 1, node + 2) for node in range(0, 10, 2)}, [1, 3, 5, 7, 9, 10]
)

# (model params, nodes, expected (tree count, node count, malformed tree count, depth, verdict))
MODEL_CASES = [
    (dict(max_depth=5, max_iter=2), SKEWED_TREE + make_stump(1), (2, 14, 0, 5, "ok")),
    (
        None,
        make_stump(0, feature="gender", left_values=[]) + tree(1, {}, [0]),
        (2, 4, 0, 1, "ok"),
    ),
    (dict(max_depth=4), SKEWED_TREE, (1, 11, 0, 5, "too_deep")),
    (dict(max_iter=2), make_stump(0), (1, 3, 0, 1, "wrong_rounds")),
    (None, make_stump(0) + make_stump(2), (2, 6, 0, 1, "wrong_rounds")),
    (None, [], (0, 0, 0, None, "empty")),
    (
        None,
        make_stump(0) + make_stump(1)[:-1] + make_stump(2)[1:],
        (3, 7, 2, 1, "malformed"),
    ),
    (
        None,
        make_stump(0, threshold=None) + make_stump(1, feature=None),
        (2, 6, 2, None, "malformed"),
    ),
    (None, tree(0, {0: (1, 2), 1: (2, 3)}, [2, 3]), (1, 4, 1, None, "malformed")),
    (None, tree(0, {0: (2, 3), 2: (1, 4)}, [1, 3, 4]), (1, 5, 1, None, "malformed")),
    (None, make_stump(0), (1, 3, 0, 1, "orphan")),
]


def test_assigns_verdicts_and_quarantines_invalid_models(spark, tmp_path):
    base_model = dict(
        category="a", model_day=october(1), saved_at=datetime(2020, 10, 2)
    )
    models = [
        base_model | dict(model_id=n, model_params=case[0])
        for n, case in enumerate(MODEL_CASES[:-1])
    ]
    nodes = [
        node | dict(model_id=n)
        for n, case in enumerate(MODEL_CASES)
        for node in case[1]
    ]
    data_dir = write_tables(
        tmp_path / "data", dict(saved_models=models, model_nodes=nodes)
    )

    verdicts = (
        validate_saved_models(spark, data_dir, str(tmp_path)).sort("model_id").collect()
    )
    assert [row[1:] for row in verdicts] == [case[2] for case in MODEL_CASES]
    for table, rows in dict(saved_models=models, model_nodes=nodes).items():
        passed = read_stored_rows(tmp_path / "passed" / f"{table}.parquet")
        quarantined = read_stored_rows(tmp_path / "quarantine" / f"{table}.parquet")
        assert_same_rows(passed, query(data_dir, f"FROM {table} WHERE model_id < 2"))
        assert len(passed) + len(quarantined) == len(rows) and "ok" not in column(
            quarantined, "verdict"
        )


def test_empty_input_returns_no_verdicts(spark, empty_dir):
    assert validate_saved_models(spark, empty_dir).count() == 0
