"""Read tables without Spark and compare results as multisets of rows."""

import json
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from functools import cache

import pyarrow.parquet as pq


@cache
def stored(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df, *json_columns):
    """Collect a DataFrame's rows as dicts, parsing the JSON strings in `json_columns`."""
    rows = df.toArrow().to_pylist()
    return [
        row | {name: row[name] and json.loads(row[name]) for name in json_columns}
        for row in rows
    ]


def _normalize_value(value):
    if isinstance(value, dict):
        return (
            tuple(sorted((key, _normalize_value(item)) for key, item in value.items()))
            or "{}"
        )
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, bool):
        return ("flag", value)
    if isinstance(value, float | Decimal):
        # Add a small offset so short decimals don't land on a rounding boundary.
        return float(value) if value % 1 == 0 else round(float(value) + 1.234e-11, 9)
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def assert_same_rows(actual, expected):
    actual_counts = Counter(map(_normalize_value, actual))
    expected_counts = Counter(map(_normalize_value, expected))
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert not (
        extra or missing
    ), f"{len(extra)} unexpected, such as {extra[:2]}\n{len(missing)} missing, such as {missing[:2]}"


def compute_roc_auc(labeled_scores):
    """Return ROC AUC for (score, is_positive) pairs: the probability that a positive outranks a negative."""
    positives = [score for score, is_positive in labeled_scores if is_positive]
    negatives = [score for score, is_positive in labeled_scores if not is_positive]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))
