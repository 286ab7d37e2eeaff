"""Small synthetic tables covering the data quality issues that the jobs must handle."""

import random
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")
INF = float("inf")
INT_MAX = 2**31 - 1
LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT = pa.string()
DAY = pa.date32()
TIMESTAMP = pa.timestamp("us")

SNAPSHOT_SCHEMA = {
    "user_id": LONG,
    "grass_region": TEXT,
    "grass_date": DAY,
    "age_range": TEXT,
    "gender": TEXT,
    "tenure_months": INT,
    "visits_30d": INT,
    "spend_30d": DOUBLE,
    "last_search": TEXT,
    **{f"label_category{number}": INT for number in range(1, 5)},
    "label_category5": TEXT,
    "label_category6": DOUBLE,
    "label_category7": pa.bool_(),
    "loaded_at": TIMESTAMP,
}
SCHEMAS = {
    "profile_snapshots": SNAPSHOT_SCHEMA,
    "late_snapshots": dict(reversed(SNAPSHOT_SCHEMA.items()), delivery_no=INT),
    "labeled_examples": dict(user_id=TEXT, label=INT, feature1=INT),
    "past_predictions": dict(user_id=LONG, category=TEXT, run_day=DAY, split=TEXT)
    | dict(age_range=TEXT, gender=TEXT, label=INT, probability=DOUBLE),
    "served_scores": dict(user_id=LONG, category=TEXT, score_day=DAY)
    | dict(probability=DOUBLE, scored_at=TIMESTAMP),
    "run_requests": dict(
        request_id=LONG, starting_day=TEXT, production_list=pa.list_(TEXT)
    )
    | dict(rolling_days=INT, np_ratio=DOUBLE),
    "saved_models": dict(
        model_id=LONG, category=TEXT, model_day=DAY, saved_at=TIMESTAMP
    )
    | dict(model_params=pa.struct(dict(max_depth=INT, max_iter=INT))),
    "model_nodes": dict(
        model_id=LONG, tree_no=INT, node_no=INT, tree_weight=DOUBLE, feature=TEXT
    )
    | dict(threshold=DOUBLE, left_values=pa.list_(TEXT), left_no=INT, right_no=INT)
    | dict(prediction=DOUBLE, gain=DOUBLE, n_rows=LONG),
    "events": dict(
        event_id=LONG, ts=TIMESTAMP, user_id=LONG, event_type=TEXT, value=DOUBLE
    ),
    "customer": dict(c_custkey=LONG, c_nationkey=INT, c_mktsegment=TEXT),
    "nation": dict(n_nationkey=INT, n_regionkey=INT),
    "region": dict(r_regionkey=INT, r_name=TEXT),
}

GUEST_USER_ID = -1
USERS = [None, 2**62, *[GUEST_USER_ID] * 20, *range(40)]
REGIONS = [*["TW"] * 12, "tw", "", "../01=%41"]
AGES = [
    None,
    "",
    "unknown",
    "Unknown",
    "18-24",
    "18-24 ",
    "18-24|25-34",
    "25-34",
    "25-34",
]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
GENDERS = [None, "female", "female", "male", "it's", "é", "é", "ｆ", "\U0001f600"]
COUNTS = [None, 0, -3, INT_MAX, *range(1, 12)]
SPENDS = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    -4.5,
    *[quarters / 4 for quarters in range(30)],
]
LABELS = [None, 2, -1, *[1] * 4, *[0] * 16]
TEXT_LABELS = [
    None,
    "",
    "0",
    "1",
    " +1\t",
    "01",
    "-0",
    "1.0",
    "true",
    "１",
    "1\n",
    "\x001",
]
TEXT_LABELS += [
    "2147483648",
    "-2147483648",
    "0" * 30 + "1",
    "1 1",
    " 1",
    "+",
    "1e0",
    "\x0b2",
]
DOUBLE_LABELS = [
    None,
    NAN,
    INF,
    0.9,
    1.7,
    -0.9,
    1.0,
    2147483647.5,
    2147483648.0,
    -2147483648.9,
]
PROBABILITIES = [
    None,
    NAN,
    -1.0,
    1.5,
    0.0,
    -0.0,
    1.0,
    *[0.5] * 8,
    *[n / 31 for n in range(31)],
]
FEATURE_VALUES = dict(
    age_range=AGES,
    gender=GENDERS,
    tenure_months=COUNTS,
    visits_30d=COUNTS,
    spend_30d=SPENDS,
)


def october(day: int) -> date:
    """Return a date in October 2020; out-of-range days roll over into earlier or later months."""
    return date(2020, 9, 30) + timedelta(day)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables to ``data_dir``; omitted tables are empty and missing values are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_snapshot(day: int, **overrides) -> dict:
    """Build a snapshot row for the default region, loaded the next morning."""
    loaded_at = datetime.combine(october(day + 1), time(6))
    return (
        dict(grass_region="TW", grass_date=october(day), loaded_at=loaded_at)
        | overrides
    )


def make_shopper_snapshots(
    days: Iterable[int], users: int = 150, seed: int = 11, **overrides
) -> list[dict]:
    """Generate snapshots whose labels a model can predict better than any single feature can.

    Category 1 buyers tend to visit often and spend little. Category 2 buyers tend to be high
    spenders or female.
    """
    rng, rows = random.Random(seed), []
    for day, user_id in product(days, range(users)):
        visits = rng.randrange(20)
        spend = rng.randrange(100)
        gender = rng.choice(["female", "male", "male", None])
        probs = [
            0.8 * (visits > 11 and spend < 50),
            0.5 * (spend > 70 or gender == "female"),
        ]
        label1, label2 = (int(rng.random() < prob + 0.02) for prob in probs)
        profile = dict(
            gender=gender, age_range=rng.choice(AGES), tenure_months=rng.choice(COUNTS)
        )
        activity = dict(visits_30d=visits, spend_30d=float(spend))
        labels = dict(label_category1=label1, label_category2=label2)
        rows.append(
            make_snapshot(day, user_id=user_id, **profile, **activity, **labels)
            | overrides
        )
    return rows


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def make_rows(count: int, **choices) -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 10)

    def make_timestamps(*days: int) -> list[datetime]:
        return [
            datetime.combine(october(day), time(hour))
            for day in days
            for hour in (0, 23)
        ]

    profile = FEATURE_VALUES | {
        f"label_category{number}": LABELS for number in range(1, 4)
    }
    profile |= dict(user_id=USERS, grass_region=REGIONS, last_search=[None, "x" * 3000])
    profile |= dict(label_category4=[None, 1], label_category5=TEXT_LABELS)
    profile |= dict(label_category6=DOUBLE_LABELS, label_category7=[None, True, False])
    profile |= dict(loaded_at=make_timestamps(20, 23, 29, 30, 32, 34, 35, 36, 44))
    days = [
        october(day) for day in (-70, 4, 16, 18, 21, 22, 24, 28, 29, 31, 31, 32, 32, 34)
    ]
    saved_models = [
        ("category1", 22, 23),
        ("category1", 22, 40),
        ("category1", 29, 30),
        ("category1", 29, 30),
        ("category2", 29, 30),
        ("category2", 29, 31),
        ("category2", 29, 29),
        ("category2", 32, 33),
        ("", 60, 61),
    ]
    requests = make_rows(
        60,
        starting_day=[
            *[None] * 4,
            "2020-10-24",
            "2020-11-02",
            "9999-12-31",
            "0001-01-01",
        ]
        + ["2020-02-30", "2020-10-31\n", "2020-1-5", "0000-01-01"],
        production_list=[
            None,
            [],
            [None],
            ["category4", "category3", "category4", "Category1"],
        ],
        rolling_days=[None, None, 0, -INT_MAX - 1, 1, 3, 200, INT_MAX],
        np_ratio=[None, None, None, 0.5, 1e308, 0.0, NAN, INF],
    )
    return {
        "profile_snapshots": make_rows(1800, grass_date=days, **profile),
        "late_snapshots": make_rows(
            120,
            grass_date=list(map(october, (25, 29, 33))),
            delivery_no=[-1, 0, 2],
            **profile,
        ),
        "labeled_examples": make_rows(
            900, user_id=[None, "", "a", "b"], label=LABELS, feature1=COUNTS
        ),
        "past_predictions": make_rows(
            2500,
            user_id=USERS,
            category=[*["category1"] * 40, "", "a/b"],
            run_day=list(map(october, (10, 17, 24))),
            split=["train", "validation", "test", "test", "Test"],
            age_range=AGES[1:],
            gender=GENDERS[1:],
            label=LABELS,
            probability=PROBABILITIES,
        ),
        "served_scores": make_rows(
            700,
            user_id=USERS,
            category=["category1", "category2", "category3", "", *GENDERS[-2:]],
            score_day=list(map(october, (32, 34, 36))),
            probability=PROBABILITIES,
            scored_at=make_timestamps(33, 37),
        ),
        "run_requests": [
            row | {"request_id": request_id} for request_id, row in enumerate(requests)
        ],
        "saved_models": [
            dict(
                model_id=model_id,
                category=category,
                model_day=october(day),
                saved_at=make_timestamps(saved_day)[0],
            )
            for model_id, (category, day, saved_day) in enumerate(saved_models)
        ],
        "model_nodes": [
            node
            for model_id in (0, 1, 3, 4, 5, 7)
            for node in make_malformed_trees(rng, model_id)
        ],
        "events": make_rows(
            300,
            event_id=range(100),
            ts=[None, *make_timestamps(1, 2)],
            user_id=USERS,
            event_type=[None, "purchase", "Purchase", "signup", "view", "view"],
            value=[None, NAN, 150.0, 150.5, *[3.0] * 5],
        ),
        "customer": [
            dict(c_custkey=user_id, c_nationkey=[None, 0, 1, 2][user_id % 4])
            | dict(c_mktsegment=rng.choice(AGES))
            for user_id in range(30)
        ],
        "nation": [
            dict(n_nationkey=0, n_regionkey=0),
            dict(n_nationkey=1, n_regionkey=9),
        ],
        "region": [dict(r_regionkey=0, r_name="ASIA")],
    }


def make_malformed_trees(rng: random.Random, model_id: int) -> list[dict]:
    """Build trees with missing nodes, roots and splits, and dangling, backward or shared children."""
    nodes = []
    for tree_no in rng.sample(range(-2, 30), 12):
        for node_no in range(-1, 15):
            if rng.random() < 0.1:
                continue
            feature = rng.choice([None, *FEATURE_VALUES, *FEATURE_VALUES])
            left_no, right_no = (
                2 * node_no + offset if rng.random() < 0.8 else rng.randrange(-1, 15)
                for offset in (1, 2)
            )
            nodes.append(
                dict(
                    model_id=model_id, tree_no=tree_no, node_no=node_no, feature=feature
                )
                | dict(left_no=left_no, right_no=right_no, n_rows=rng.randrange(1, 99))
                | dict(
                    threshold=rng.choice(
                        [None, -3.0, 0.0, 2.0, 3.5, 5.0, 7.0, float(INT_MAX)]
                    )
                )
                | dict(
                    left_values=rng.choice(
                        [None, [], *[rng.sample(AGES + GENDERS, 7)] * 6]
                    )
                )
                | dict(
                    tree_weight=rng.choice([0.1, 0.1, 1.0]),
                    gain=rng.choice([None, 0.5]),
                )
                | dict(prediction=rng.randrange(-999, 999) / 1000)
            )
    rng.shuffle(nodes)
    return nodes
