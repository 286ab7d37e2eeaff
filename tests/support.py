"""Comparing results, and plain-Python versions of the rules to compare them with."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pytest


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def query(data_dir: str, sql: str) -> list[dict]:
    return connect_duckdb(data_dir).sql(sql).to_arrow_table().to_pylist()


def to_records(frame) -> list[dict]:
    return frame.toArrow().to_pylist()


def read_stored_rows(folder) -> list[dict]:
    """The rows of a written table, with its partition values, as another engine reads them."""
    table = duckdb.sql(
        f"FROM read_parquet('{folder}/**/*.parquet', hive_partitioning = true)"
    )
    return table.to_arrow_table().to_pylist()


def select_fields(rows: list[dict], *names: str) -> list[dict]:
    return [{name: row[name] for name in names} for row in rows]


def group_rows(rows, *keys) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return groups


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Equal as bags of rows, with a tolerance for floating-point numbers."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert got == {
            name: _to_approx(value, tolerance) for name, value in wanted.items()
        }


def assert_binomial(count: int, trials: int, chance: float) -> None:
    assert (
        abs(count - trials * chance)
        <= 5 * math.sqrt(trials * chance * (1 - chance)) + 2
    )


def assert_split_shares(rows: list[dict], fraction: float) -> None:
    """Each label's rows are divided as 5% test, then thinning, then 80/20 would divide them."""
    for label, own in group_rows(rows, "label").items():
        kept = 0.95 * (1.0 if label == 1 else fraction)
        chances = dict(
            test=0.05, train=0.8 * kept, validation=0.2 * kept, dropped=0.95 - kept
        )
        counts = Counter(row["split"] for row in own)
        assert set(counts) <= {split for split, chance in chances.items() if chance > 0}
        for split, chance in chances.items():
            assert_binomial(counts[split], len(own), chance)


def roc_auc(labels, scores) -> float:
    """The share of all positive-negative pairs in the right order, ties counting half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    below, not_above = (
        np.searchsorted(negatives, positives, side) for side in ("left", "right")
    )
    return float((below + not_above).sum() / 2 / len(positives) / len(negatives))


def pr_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    _, step = np.unique(-scores, return_inverse=True)
    true = np.bincount(step, labels).cumsum()
    picked = np.bincount(step).cumsum()
    precision, recall = true / picked, true / true[-1]
    return float(np.trapezoid([precision[0], *precision], [0, *recall]))


def column(rows: list[dict], name: str) -> list:
    return [row[name] for row in rows]


def get_model_trees(nodes: list[dict], model_id: int) -> dict[int, dict[int, dict]]:
    """A model's nodes by tree number, ascending, and by node number."""
    own = group_rows(
        [node for node in nodes if node["model_id"] == model_id], "tree_no"
    )
    return {
        number: {node["node_no"]: node for node in own[number]}
        for number in sorted(own)
    }


def trace_decision_path(tree: dict[int, dict], row: dict) -> list[dict]:
    """The nodes that a row visits, one comparison at a time."""
    path, number = [], 0
    while number in tree and (not path or number > path[-1]["node_no"]):
        path.append(node := tree[number])
        number = node["left_no"] if _goes_left(node, row) else node["right_no"]
    return path


def node_value(node: dict) -> float:
    return node["tree_weight"] * node["prediction"]


def reference_margin(trees: dict, row: dict) -> float:
    paths = [trace_decision_path(tree, row) for tree in trees.values()]
    return sum(node_value(path[-1]) for path in paths if path)


def get_file_mtimes(folder) -> dict[str, int]:
    """Every file with its time of change, to tell whether anything was written again."""
    paths = filter(Path.is_file, Path(folder).rglob("*"))
    return {str(path): path.stat().st_mtime_ns for path in paths}


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def _goes_left(node: dict, row: dict) -> bool:
    value = row.get(node["feature"])
    if node["feature"] in ("age_range", "gender"):
        return ("unknown" if value is None else value) in (node["left_values"] or [])
    if node["feature"] is None or node["threshold"] is None:
        return False
    return (0 if value is None or math.isnan(value) else value) <= node["threshold"]


def _to_approx(value, tolerance: float):
    first = value[0] if isinstance(value, list) and value else value
    if isinstance(first, float):
        return pytest.approx(value, rel=tolerance, abs=tolerance, nan_ok=True)
    return value


def _sort_key(row: dict) -> tuple:
    def rough(value):
        if isinstance(value, list):
            return [rough(item) for item in value]
        return f"{value + 0.0:.7g}" if isinstance(value, float) else value

    values = [row[name] for name in sorted(row)]
    exact = [value for value in values if not isinstance(value, (float, list))]
    return repr(exact), repr(rough(values))
