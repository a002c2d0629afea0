"""Small edge-case tables that satisfy only the guaranteed key constraints.

All data is synthetic, including the deliberately malformed CSV lines. Every table is skewed, with
one hot key holding about a third of the rows.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from churnmill.schema import (
    ADD_ON_COUNT,
    CUSTOMER_COLUMNS,
    FEATURE_COLUMNS,
    NUMERIC_FEATURES,
    PRODUCTION_MODEL,
)

EDGE_CASE_STRINGS = [
    None,
    None,
    "",
    " ",
    "yes",
    " Yes",
    "Ch\u00e8que",
    "Che\u0300que",
    "\U0001f4b3",
    "\uff3a",
    'a "b", c\\',
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -0.0, -12.5, 9000.0]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    " ",
    "n/a",
    "12,50",
    "1_000",
    "12d",
    "NaN",
    "1e999",
    " 7.50 ",
    "750e-2",
    ".5",
    "2.",
    "\t3",
]
EDGE_CASE_PROBABILITIES = [
    None,
    math.nan,
    math.inf,
    -0.1,
    1.5,
    0.0,
    -0.0,
    1.0,
    0.5,
    0.5,
    0.3,
    0.1,
    1e-20,
]
MODELS = [PRODUCTION_MODEL, "a", "b", "c", "d", "e", "f", "g", "lonely"]
RUN_IDS = range(1, 41)
EXPERIMENT_IDS = range(-2, 10)

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us")
_INPUT_TYPE = pa.struct(
    {"input_name": _TEXT, "input_type": _TEXT, "fill_value": _DOUBLE}
)
_NODE_TYPE = pa.struct(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "input_name": _TEXT,
        "threshold": _DOUBLE,
        "category": _TEXT,
    }
    | {"yes_node": pa.int32(), "no_node": pa.int32(), "leaf_value": _DOUBLE}
)
_RAW_FIELDS = dict.fromkeys(CUSTOMER_COLUMNS, _TEXT) | {
    "senior_citizen": pa.int32(),
    "tenure": pa.int32(),
    "monthly_charges": _DOUBLE,
}
_PREPARED_FIELDS = _RAW_FIELDS | {"senior_citizen": _TEXT, "total_charges": _DOUBLE}
_MODEL_VERSION_FIELDS = {"model_name": _TEXT, "model_version": _LONG}

SCHEMAS = {
    "subscribers": {"row_id": _LONG} | _RAW_FIELDS,
    "extract_lines": {
        "line_id": _LONG,
        "file_name": _TEXT,
        "line_no": pa.int32(),
        "line_text": _TEXT,
    },
    "training_versions": {"row_id": _LONG, "table_version": _LONG}
    | _PREPARED_FIELDS
    | {"split": _TEXT},
    "subscriber_feed": {"event_id": _LONG, "event_time": _TIME} | _RAW_FIELDS,
    "score_log": {
        "run_id": _LONG,
        "eval_set": _TEXT,
        "customer_id": _TEXT,
        "churn": _TEXT,
    }
    | {"probability": _DOUBLE, "scored_at": _TIME},
    "experiments": {
        "experiment_id": _LONG,
        "experiment_name": _TEXT,
        "last_update_time": _TIME,
    },
    "runs": {
        "run_id": _LONG,
        "experiment_id": _LONG,
        "run_name": _TEXT,
        "run_status": _TEXT,
        "start_time": _TIME,
    }
    | {"end_time": _TIME, "table_version": _LONG}
    | {"params": pa.list_(pa.struct({"param_name": _TEXT, "param_value": _TEXT}))},
    "run_metrics": {
        "run_id": _LONG,
        "metric_name": _TEXT,
        "metric_value": _DOUBLE,
        "logged_at": _TIME,
    },
    "registered_models": {
        "model_name": _TEXT,
        "experiment_prefix": _TEXT,
        "description": _TEXT,
    },
    "model_versions": _MODEL_VERSION_FIELDS
    | {"run_id": _LONG, "description": _TEXT, "created_at": _TIME},
    "alias_events": {
        "event_seq": _LONG,
        "model_name": _TEXT,
        "model_alias": _TEXT,
        "model_version": _LONG,
    }
    | {"set_at": _TIME},
    "saved_models": {
        "run_id": _LONG,
        "base_margin": _DOUBLE,
        "inputs": pa.list_(_INPUT_TYPE),
        "nodes": pa.list_(_NODE_TYPE),
    },
}


class _TestDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.2):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def hot(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def time(self):
        return datetime(2025, 1, 1) + timedelta(hours=12 * self.randrange(60))

    def customer_id(self):
        return self.mostly(f"C{self.hot(range(60))}", [None, "", "c1"], 0.1)

    def label(self):
        return self.mostly(
            self.choice(["Yes", "No", "No"]), [None, "yes", "Pending", ""]
        )

    def customer(self):
        record = {
            name: self.mostly(self.choice(["Yes", "No"]), EDGE_CASE_STRINGS, 0.1)
            for name in CUSTOMER_COLUMNS
        }
        return record | {
            "customer_id": self.customer_id(),
            "senior_citizen": self.mostly(self.randrange(2), [None, 2, -1]),
            "tenure": self.mostly(self.randrange(30), [None, -1, 2**31 - 1], 0.05),
            "monthly_charges": self.mostly(
                self.hot([n / 4 for n in range(80, 400)]), EDGE_CASE_NUMBERS
            ),
            "total_charges": self.mostly(
                f"{self.expovariate(0.001):.2f}", EDGE_CASE_AMOUNTS
            ),
            "churn": self.label(),
        }

    def prepared_customer(self):
        senior = self.choice(["Yes", "No", "No", None])
        return self.customer() | {
            "senior_citizen": senior,
            "total_charges": self.mostly(self.random(), EDGE_CASE_NUMBERS),
        }

    def csv_line(self):
        fields = [
            "" if value is None else str(value) for value in self.customer().values()
        ]
        fields[5] = self.mostly(
            fields[5], [" 7 ", "+3", "2147483648", "1.0", "x", " ", "9" * 20], 0.05
        )
        fields = self.mostly(
            fields, [fields[:1], fields[:20], fields + [""], fields + ["x", "y"]], 0.1
        )
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(fields)
        line = buffer.getvalue()
        return self.mostly(
            line,
            ["", "   ", "\t", ",".join(CUSTOMER_COLUMNS), '"open,' + line, line + 'x"'],
            0.1,
        )

    def tree(self, tree_no, depth, nodes):
        """Append a random tree's nodes in depth-first order and return the root's node number."""
        node = {"tree_no": tree_no, "node_no": len(nodes)}
        nodes.append(node)
        if depth == 0 or self.random() < 0.15:
            node["leaf_value"] = self.gauss(0, 0.6)
        else:
            feature = self.choice(
                [*FEATURE_COLUMNS, *NUMERIC_FEATURES, *NUMERIC_FEATURES, ADD_ON_COUNT]
            )
            if feature in (*NUMERIC_FEATURES, ADD_ON_COUNT):
                node["threshold"] = self.choice([0.0, 0.5, 3.0, 15.0, 20.0, 60.25])
            else:
                node["category"] = self.mostly(
                    self.choice(["Yes", "No"]), EDGE_CASE_STRINGS[2:]
                )
            children = {
                branch: self.tree(tree_no, depth - 1, nodes)
                for branch in ("no_node", "yes_node")
            }
            node.update(children, input_name=feature)
        return node["node_no"]

    def saved_model(self, run_id, tree_count, **type_overrides):
        input_types = dict.fromkeys(FEATURE_COLUMNS, "string") | dict.fromkeys(
            NUMERIC_FEATURES, "double"
        )
        inputs = [
            {
                "input_name": name,
                "input_type": dtype,
                "fill_value": None if dtype == "string" else self.uniform(0, 40),
            }
            for name, dtype in (
                input_types | {ADD_ON_COUNT: "bigint"} | type_overrides
            ).items()
        ]
        trees = [[] for _ in range(tree_count)]
        for tree_no, nodes in enumerate(trees):
            self.tree(tree_no, 4, nodes)
        nodes = [node for tree in trees for node in tree]
        self.shuffle(nodes)
        return {"run_id": run_id, "base_margin": -0.4, "inputs": inputs, "nodes": nodes}

    def description(self):
        boundary_values = [
            None,
            "",
            "x" * 20,
            " " * 21,
            "\U0001f4b3" * 20,
            "e\u0301" * 11,
        ]
        return self.mostly("described well enough", boundary_values, 0.5)

    def tied_time(self):
        return self.choice([datetime(2025, 1, 15), self.time()])

    def subscribers(self):
        return [{"row_id": 3 * n - 5} | self.customer() for n in range(200)]

    def extract_lines(self):
        row_counts = {"big.csv": 120, "b.csv": 60, "c.csv": 3, "header only.csv": 0}
        header = "\ufeff" + ",".join(CUSTOMER_COLUMNS)
        line_keys = [
            (name, line_no)
            for name, row_count in row_counts.items()
            for line_no in range(1, row_count + 2)
        ]
        return [
            {
                "line_id": n,
                "file_name": name,
                "line_no": line_no,
                "line_text": header if line_no == 1 else self.csv_line(),
            }
            for n, (name, line_no) in enumerate(line_keys)
        ]

    def training_versions(self):
        unchanged_rows = [
            self.prepared_customer() | {"customer_id": f"S{n}", "split": "train"}
            for n in range(20)
        ]
        rows = []
        for version, row_count in ((2, 30), (9, 80), (10, 120)):
            splits = self.choices(["train", "train", "test", "Test"], k=row_count)
            for record in unchanged_rows + [
                self.prepared_customer() | {"split": split} for split in splits
            ]:
                rows.append({"row_id": len(rows), "table_version": version} | record)
        return rows

    def subscriber_feed(self):
        events = [
            {"event_id": n, "event_time": self.time()} | self.customer()
            for n in range(150)
        ]
        return events + [self.hot(events) for _ in range(150)]

    def score_log(self):
        return [
            {
                "run_id": self.hot(range(1, 30)),
                "eval_set": self.choice(
                    ["training", "val", "test", "test", "live", "live", "Test"]
                ),
                "customer_id": self.customer_id(),
                "churn": self.label(),
                "probability": self.mostly(
                    round(self.random(), 2), EDGE_CASE_PROBABILITIES
                ),
                "scored_at": self.time(),
            }
            for _ in range(1500)
        ]

    def experiments(self):
        names = ["/x/a_b", "/x/a-b", "/x/a_b%", "/X/a", "/y\U0001f4b3z", ""]
        return [
            {
                "experiment_id": n,
                "experiment_name": self.choice(names),
                "last_update_time": self.mostly(self.tied_time(), [None]),
            }
            for n in EXPERIMENT_IDS
        ]

    def runs(self):
        params = [
            {"param_name": n, "param_value": v}
            for n in ("rate", "depth", None)
            for v in ("0.1", "0.10", None)
        ]
        return [
            {
                "run_id": n,
                "experiment_id": self.hot(EXPERIMENT_IDS),
                "run_name": self.mostly("baseline", [None, "Baseline", "tuned"]),
                "run_status": self.mostly("FINISHED", ["FAILED", "RUNNING"]),
                "start_time": self.tied_time(),
                "table_version": self.choice([None, 2, 5, 9, 10, 11]),
                "params": self.mostly(self.choices([None, *params], k=4), [None, []]),
            }
            for n in RUN_IDS
        ]

    def run_metrics(self):
        return [
            {
                "run_id": self.hot(range(1, 45)),
                "metric_name": self.mostly(
                    "val_f1_score",
                    ["training_f1_score", "val_roc_auc", "val.f1_score"],
                    0.5,
                ),
                "metric_value": self.mostly(
                    self.choice([0.5, 0.6, 0.03125, self.random()]),
                    [math.nan, math.inf],
                ),
                "logged_at": self.tied_time(),
            }
            for _ in range(250)
        ]

    def registered_models(self):
        prefixes = [
            "/x/a_b",
            "/x/a_b",
            "/x/a_b%",
            "",
            None,
            "/x/a%",
            "/y\U0001f4b3",
            "/X",
            "/x/a-",
        ]
        return [
            {
                "model_name": name,
                "experiment_prefix": prefix,
                "description": self.description(),
            }
            for name, prefix in zip(MODELS, prefixes)
        ]

    def model_versions(self):
        return [
            {
                "model_name": name,
                "model_version": version,
                "run_id": (
                    version
                    if name == PRODUCTION_MODEL
                    else self.mostly(self.hot(RUN_IDS), [None, 999], 0.1)
                ),
                "description": self.description(),
                "created_at": self.time(),
            }
            for name in MODELS[:-1]
            for version in range(1, 25 if name == "a" else 7)
            if name == PRODUCTION_MODEL or self.random() < 0.85
        ]

    def alias_events(self):
        aliases = ["Champion", "Challenger", "Challenger", "champion"]
        events = [
            (self.hot(MODELS[1:-1]), self.choice(aliases), self.randrange(1, 8))
            for _ in range(70)
        ]
        events += [
            (PRODUCTION_MODEL, *event)
            for event in (("Champion", 4), ("Champion", 1), ("Challenger", 2))
        ]
        return [
            dict(zip(SCHEMAS["alias_events"], (2 * n, *event, self.time())))
            for n, event in enumerate(events)
        ]

    def saved_models(self):
        return [
            self.saved_model(1, 12, tenure="bigint"),
            self.saved_model(2, 5, total_charges="int"),
            self.saved_model(3, 0, region="string"),
        ]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate shuffled rows for all twelve tables."""
    generator = _TestDataGenerator(seed)
    rows_by_table = {name: getattr(generator, name)() for name in SCHEMAS}
    for rows in rows_by_table.values():
        generator.shuffle(rows)
    return rows_by_table


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)


def write_tables(
    folder: Path, rows_by_table: dict[str, list[dict]], parts: int = 2
) -> str:
    """Write each table as a directory of ``parts`` Parquet files and return the data directory path."""
    for table_name, rows in rows_by_table.items():
        for part in range(parts):
            write_rows(
                folder / f"{table_name}.parquet" / f"part-{part}.parquet",
                table_name,
                rows[part::parts],
            )
    return str(folder)
