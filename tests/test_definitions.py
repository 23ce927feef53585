"""Compare report jobs with row-by-row Python reference implementations on the edge-case tables."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import partial
from itertools import combinations
from statistics import fmean, median, pstdev

import numpy as np
import pandas as pd
import pytest

from riskloom.cli import discover_jobs
from riskloom.schemas import APPLICATION, BUREAU, FEATURES, FEATURE_GROUPS, PREVIOUS
from riskloom.session import run_concurrently
from tests import brute_force
from tests.made_up import NOW, create_arrow_table, make_edge_case_tables

TABLES = {
    name: create_arrow_table(name, rows).to_pylist()
    for name, rows in make_edge_case_tables().items()
}
APPLICATIONS = {row["sk_id_curr"]: row for row in TABLES["application_train"]}
DATES = {
    i: row["application_date"]
    for i, row in APPLICATIONS.items()
    if row["application_date"]
}
SCORES = [
    row | {"target": APPLICATIONS.get(row["sk_id_curr"], {}).get("target")}
    for row in TABLES["served_scores"]
    if row["score"] is not None
]

REFERENCE_IMPLEMENTATIONS = {}


def defines(rows):
    """Register a function that yields the expected rows for the job of the same name."""
    REFERENCE_IMPLEMENTATIONS[rows.__name__] = rows
    return rows


@pytest.fixture(scope="module")
def results(spark, odd_data):
    def run_job(name: str) -> list[tuple]:
        return list(map(tuple, discover_jobs()[name](spark, odd_data).collect()))

    return dict(
        zip(
            REFERENCE_IMPLEMENTATIONS,
            run_concurrently(
                spark, [partial(run_job, name) for name in REFERENCE_IMPLEMENTATIONS]
            ),
        )
    )


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def mean(values) -> float | None:
    non_null = [value for value in values if value is not None]
    return fmean(non_null) if non_null else None


def share(numerator, denominator) -> float | None:
    return None if numerator is None or not denominator else numerator / denominator


def snapshot(group, applicant_id, as_of=NOW) -> dict:
    applicant_rows = [
        row for row in TABLES[group.table] if row["sk_id_curr"] == applicant_id
    ]
    eligible_rows = [
        row for row in applicant_rows if as_of and row["feature_timestamp"] <= as_of
    ]
    return max(eligible_rows, key=lambda row: row["feature_timestamp"], default={})


def inputs(applicant_id, as_of=NOW) -> dict | None:
    if not snapshot(APPLICATION, applicant_id, as_of):
        return None
    features = dict(
        item
        for group in FEATURE_GROUPS
        for item in snapshot(group, applicant_id, as_of).items()
    )
    return {name: float(features.get(name) or 0) for name in FEATURES}


def get_tree_nodes(run_id: str) -> list[dict]:
    return [node for node in TABLES["model_trees"] if node["run_id"] == run_id]


def score(run_id: str, features: dict) -> float:
    return float(
        brute_force.sigmoid(brute_force.tree_margin(get_tree_nodes(run_id), features))
    )


def compute_decile_edges(values: list[float]) -> list[float]:
    return sorted(
        {sorted(values)[math.ceil(k * len(values) / 10) - 1] for k in range(1, 10)}
    )


def count_per_bin(values: list[float], edges: list[float]) -> list[int]:
    bin_counts = Counter(sum(edge < value for edge in edges) for value in values)
    return [bin_counts[bin_no] for bin_no in range(len(edges) + 1)]


def psi(baseline: list[float], current: list[float]) -> float:
    edges = compute_decile_edges(baseline)
    p, q = (
        np.maximum(np.array(count_per_bin(v, edges)) / len(v), 0.0001)
        for v in (baseline, current)
    )
    return float(((p - q) * np.log(p / q)).sum())


SPLIT_DAY = np.quantile([day.toordinal() for day in DATES.values()], 0.7)
PERIOD_BY_APPLICANT = {
    i: "early" if day.toordinal() <= SPLIT_DAY else "late" for i, day in DATES.items()
}
INPUTS = {i: features for i in APPLICATIONS if (features := inputs(i))}
APPLICANTS_BY_PERIOD = group_rows(
    (i for i in INPUTS if i in DATES), PERIOD_BY_APPLICANT.get
)


def get_feature_values(feature: str, applicant_ids: list[int]) -> list[float]:
    return [INPUTS[applicant_id][feature] for applicant_id in applicant_ids]


@defines
def check_entity_keys():
    yield 100_001, 1, 1, 1, True
    yield 500, 3, 2, 2, False
    yield 501, 2, 1, 1, False
    for applicant_id in range(600, 610):
        yield applicant_id, 2, 1, 1, False


@defines
def key_coverage_report():
    for table in (
        "bureau",
        "previous_application",
        *(group.table for group in FEATURE_GROUPS),
    ):
        key_counts = Counter(row["sk_id_curr"] for row in TABLES[table])
        n_null = key_counts.pop(None, 0)
        orphan_counts = [
            n
            for applicant_id, n in key_counts.items()
            if applicant_id not in APPLICATIONS
        ]
        top_key = min(
            key_counts,
            key=lambda applicant_id: (-key_counts[applicant_id], applicant_id),
        )
        unmatched_counts = (
            n_null,
            sum(orphan_counts),
            len(orphan_counts),
            len(APPLICATIONS.keys() - key_counts.keys()),
        )
        yield table, len(TABLES[table]), *unmatched_counts, top_key, key_counts[top_key]


@defines
def feature_catalog():
    for group in FEATURE_GROUPS:
        for feature in group.features:
            name, data_type = feature.name, feature.data_type.simpleString()
            n_stored = sum(row[name] is not None for row in TABLES[group.table])
            n_served = sum(
                snapshot(group, i).get(name) is not None for i in APPLICATIONS
            )
            metadata = (
                name,
                FEATURES.index(name) + 1,
                group.table,
                data_type,
                feature.meaning,
            )
            yield *metadata, n_stored, n_served, n_served / len(APPLICATIONS)


@defines
def feature_freshness():
    for group in FEATURE_GROUPS:
        snapshots = filter(
            None, (snapshot(group, applicant_id) for applicant_id in APPLICATIONS)
        )
        ages = [
            (NOW - row["feature_timestamp"]) / timedelta(days=1) for row in snapshots
        ]
        counts = len(ages), len(APPLICATIONS) - len(ages), sum(age > 90 for age in ages)
        yield group.table, *counts, fmean(ages), median(ages), max(ages)


@defines
def store_consistency_audit():
    ratio_checks = [
        (APPLICATION, "credit_income_ratio", "amt_credit", "amt_income_total"),
        (APPLICATION, "annuity_income_ratio", "amt_annuity", "amt_income_total"),
        (PREVIOUS, "approval_rate", "num_approved", "num_previous_applications"),
    ]
    for group, name, numerator_col, denominator_col in ratio_checks:
        for row in TABLES[group.table]:
            expected = share(row[numerator_col], row[denominator_col])
            if row[name] != (expected and pytest.approx(expected, rel=1e-9, abs=1e-9)):
                yield group.table, row["sk_id_curr"], row["feature_timestamp"], name
    count_checks = [
        (BUREAU, "loan", "num_prior_loans", "num_active_loans"),
        (
            PREVIOUS,
            "application",
            "num_previous_applications",
            "num_approved",
            "num_refused",
        ),
    ]
    for group, record_type, *columns in count_checks:
        for row in TABLES[group.table]:
            total, *subtotals = counts = [row[column] for column in columns]
            if None not in counts and sum(subtotals) > total:
                yield group.table, row["sk_id_curr"], row[
                    "feature_timestamp"
                ], f"{record_type}_counts"


def recompute_features(applicant_id: int) -> dict:
    features = dict(APPLICATIONS[applicant_id])
    income = features["amt_income_total"]
    for name in ("credit", "annuity"):
        features[f"{name}_income_ratio"] = share(features[f"amt_{name}"], income)
    if loans := [row for row in TABLES["bureau"] if row["sk_id_curr"] == applicant_id]:
        columns = ("amt_credit_sum_debt", "amt_credit_sum")
        features |= {
            "num_prior_loans": len(loans),
            "num_active_loans": sum(row["credit_active"] == "Active" for row in loans),
            "avg_days_credit_overdue": mean(
                row["days_credit_overdue"] for row in loans
            ),
            "total_debt_to_credit_ratio": share(
                *(sum(r[c] or 0 for r in loans) for c in columns)
            ),
        }
    if previous_applications := [
        row
        for row in TABLES["previous_application"]
        if row["sk_id_curr"] == applicant_id
    ]:
        status_counts = Counter(
            row["name_contract_status"] for row in previous_applications
        )
        features |= {
            "num_previous_applications": len(previous_applications),
            "num_approved": status_counts["Approved"],
            "num_refused": status_counts["Refused"],
            "approval_rate": status_counts["Approved"] / len(previous_applications),
            "avg_amt_application": mean(
                row["amt_application"] for row in previous_applications
            ),
        }
    return features


@defines
def store_vs_raw_skew():
    recomputed = {
        applicant_id: recompute_features(applicant_id) for applicant_id in APPLICATIONS
    }
    for group in FEATURE_GROUPS:
        for name in group.columns:
            pairs = [
                (snapshot(group, i).get(name), recomputed[i].get(name))
                for i in APPLICATIONS
            ]
            by_presence = group_rows(
                pairs, lambda pair: (pair[0] is not None, pair[1] is not None)
            )
            non_null_pairs, n_store_only, n_raw_only = (
                by_presence[1, 1],
                len(by_presence[1, 0]),
                len(by_presence[0, 1]),
            )
            n_mismatched = sum(
                abs(stored - raw) > 1e-6 * max(1, abs(raw))
                for stored, raw in non_null_pairs
            )
            yield name, len(
                non_null_pairs
            ), n_store_only, n_raw_only, n_mismatched, mean(
                abs(a - b) for a, b in non_null_pairs
            )


@defines
def leakage_audit():
    applied_at = {i: datetime.fromordinal(day.toordinal()) for i, day in DATES.items()}
    for group in FEATURE_GROUPS:
        current = {i: row for i in applied_at if (row := snapshot(group, i))}
        point_in_time = {
            i: row for i in current if (row := snapshot(group, i, applied_at[i]))
        }
        n_after_application = sum(
            row["feature_timestamp"] > applied_at[i] for i, row in current.items()
        )
        for name in group.columns:
            n_changed = sum(
                row[name] != current[i][name] for i, row in point_in_time.items()
            )
            yield name, len(current), n_after_application, len(current) - len(
                point_in_time
            ), n_changed


@defines
def yearly_store_coverage():
    for year, ids in group_rows(
        DATES, lambda applicant_id: DATES[applicant_id].year
    ).items():
        n_defaults = sum(APPLICATIONS[i]["target"] == 1 for i in ids)
        served_counts = [
            sum(bool(snapshot(group, i)) for i in ids) for group in FEATURE_GROUPS
        ]
        ratios = (snapshot(APPLICATION, i).get("credit_income_ratio") for i in ids)
        yield year, len(ids), n_defaults, *served_counts, mean(ratios)


@defines
def standardize_features():
    early = {
        name: get_feature_values(name, APPLICANTS_BY_PERIOD["early"])
        for name in FEATURES
    }
    for period, applicant_ids in APPLICANTS_BY_PERIOD.items():
        for i in applicant_ids:
            z_scores = (
                (INPUTS[i][name] - fmean(v)) / (pstdev(v) or 1)
                for name, v in early.items()
            )
            yield i, period, *z_scores


@defines
def latest_run_vs_baseline():
    for experiment, runs in group_rows(
        TABLES["training_runs"], lambda run: run["experiment"]
    ).items():
        latest_run = min(runs, key=lambda run: (NOW - run["start_time"], run["run_id"]))
        metric_names = ("val_auc", "val_auc_pr", "baseline_auc")
        auc, auc_pr, baseline_auc = (
            (latest_run["metrics"] or {}).get(name) or 0.0 for name in metric_names
        )
        metadata = (
            experiment,
            latest_run["run_id"],
            latest_run["run_status"],
            latest_run["start_time"],
        )
        yield *metadata, auc, auc_pr, baseline_auc, auc - baseline_auc


@defines
def compare_runs_by_setting():
    trials = [
        (
            param,
            float(value),
            -run["metrics"]["val_auc"],
            NOW - run["start_time"],
            run["run_id"],
        )
        for run in TABLES["training_runs"]
        if (run["experiment"], run["run_status"]) == ("credit-risk", "FINISHED")
        and (run["metrics"] or {}).get("val_auc") is not None
        for param, value in (run["params"] or {}).items()
        if value is not None
    ]
    for param_and_value, runs in group_rows(trials, lambda row: row[:2]).items():
        yield *param_and_value, len(runs), -fmean(run[2] for run in runs), -min(runs)[
            2
        ], min(runs)[4]


@defines
def stage_swap_sets():
    def get_risk_flags(applicant_id: int) -> tuple:
        return tuple(
            score(run_id, INPUTS[applicant_id]) > 0.5 for run_id in ("run-a", "run-c")
        )

    for risk_flags, ids in group_rows(
        APPLICANTS_BY_PERIOD["late"], get_risk_flags
    ).items():
        targets = [APPLICATIONS[i]["target"] for i in ids]
        yield *risk_flags, len(ids), len(ids) - targets.count(None), mean(targets)


@defines
def replay_request_scores():
    for request in {
        row["request_id"]: row for row in TABLES["score_requests"]
    }.values():
        request_id, applicant_id, requested_at, stage = request.values()
        prior_events = [
            event
            for event in TABLES["stage_events"]
            if requested_at and event["changed_at"] <= requested_at
        ]
        latest_events = {event["model_version"]: event for event in prior_events}
        version = max(
            (n for n, event in latest_events.items() if event["stage"] == stage),
            default=None,
        )
        if version is None:
            yield request_id, applicant_id, None, "no_model", None
        elif (features := inputs(applicant_id, requested_at)) is None:
            yield request_id, applicant_id, version, "no_features", None
        else:
            yield request_id, applicant_id, version, "scored", score(
                latest_events[version]["run_id"], features
            )


def get_labelled_scores() -> dict[str, list[dict]]:
    return group_rows(
        (row for row in SCORES if row["target"] is not None), lambda row: row["scorer"]
    )


@defines
def roc_and_precision_curves():
    for scorer, rows in get_labelled_scores().items():
        class_counts = Counter(row["target"] for row in rows)
        for threshold in {row["score"] for row in rows}:
            flagged = Counter(
                row["target"] for row in rows if row["score"] >= threshold
            )
            rates = (share(flagged[label], class_counts[label]) for label in (1, 0))
            yield scorer, threshold, flagged[1], flagged[0], flagged[
                1
            ] / flagged.total(), *rates


@defines
def score_decile_report():
    for scorer, rows in get_labelled_scores().items():
        ranked = sorted((row["score"] for row in rows), reverse=True)
        deciles = group_rows(
            rows, lambda row: 1 + 10 * ranked.index(row["score"]) // len(rows)
        )
        cumulative_positives = 0
        n_positive = sum(row["target"] for row in rows)
        for decile, decile_rows in sorted(deciles.items()):
            scores = [row["score"] for row in decile_rows]
            targets = [row["target"] for row in decile_rows]
            cumulative_positives += sum(targets)
            score_stats = min(scores), max(scores), fmean(scores)
            yield scorer, decile, len(decile_rows), *score_stats, fmean(targets), share(
                cumulative_positives, n_positive
            )


@defines
def monthly_scorer_performance():
    groups = group_rows(
        SCORES, lambda row: (row["scorer"], row["scored_at"].date().replace(day=1))
    )
    for group_key, rows in groups.items():
        labelled = [row for row in rows if row["target"] is not None]
        targets, scores = (
            np.array([row[name] for row in labelled]) for name in ("target", "score")
        )
        auc = (
            float(brute_force.roc_auc(targets, scores))
            if len(set(targets)) == 2
            else None
        )
        yield *group_key, len(rows), mean(row["score"] for row in rows), len(
            labelled
        ), mean(targets), auc


@defines
def dataset_quality_summary():
    for period, ids in APPLICANTS_BY_PERIOD.items():
        null_counts = [
            sum(
                snapshot(g, i).get(f) is None for g in FEATURE_GROUPS for f in g.columns
            )
            for i in ids
        ]
        n_duplicates = len(ids) - len({tuple(INPUTS[i].values()) for i in ids})
        n_constant = sum(
            len(set(get_feature_values(name, ids))) == 1 for name in FEATURES
        )
        null_stats = (
            len(ids) - null_counts.count(0),
            sum(null_counts),
            fmean(null_counts) / 15,
        )
        yield period, len(ids), n_duplicates, *null_stats, n_constant


@defines
def feature_correlations():
    for period, applicant_ids in APPLICANTS_BY_PERIOD.items():
        pdf = pd.DataFrame([INPUTS[applicant_id] for applicant_id in applicant_ids])
        matrices = pdf.corr(), pdf.rank().corr()
        for pair in combinations(FEATURES, 2):
            coefficients = (float(matrix.loc[pair]) for matrix in matrices)
            yield period, *pair, len(pdf), *(
                None if math.isnan(r) else r for r in coefficients
            )


@defines
def drift_psi_bins():
    for name in FEATURES:
        early = get_feature_values(name, APPLICANTS_BY_PERIOD["early"])
        late = get_feature_values(name, APPLICANTS_BY_PERIOD["late"])
        edges = compute_decile_edges(early)
        bins = zip(
            [*edges, None], count_per_bin(early, edges), count_per_bin(late, edges)
        )
        for bin_no, bin_stats in enumerate(bins):
            yield name, bin_no, *bin_stats, psi(early, late)


@defines
def monthly_feature_drift():
    def get_monitoring_month(applicant_id: int) -> date | None:
        return (
            DATES[applicant_id].replace(day=1)
            if DATES[applicant_id].year >= 2024
            else None
        )

    ids_by_month = group_rows(
        APPLICANTS_BY_PERIOD["early"] + APPLICANTS_BY_PERIOD["late"],
        get_monitoring_month,
    )
    baseline_ids = ids_by_month.pop(None)
    for name in FEATURES:
        for month, applicant_ids in ids_by_month.items():
            values = get_feature_values(name, applicant_ids)
            yield name, month, len(values), fmean(values), psi(
                get_feature_values(name, baseline_ids), values
            )


@defines
def status_mix_drift():
    for table, column in (
        ("bureau", "credit_active"),
        (PREVIOUS.source, "name_contract_status"),
    ):
        rows_by_period = group_rows(
            TABLES[table], lambda row: PERIOD_BY_APPLICANT.get(row["sk_id_curr"])
        )
        early, late = (
            [repr(row[column]) for row in rows_by_period[period]]
            for period in ("early", "late")
        )
        counts = brute_force.count_categories(early, late)
        expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
        chi_square = float(((counts - expected) ** 2 / expected).sum())
        distance = float(brute_force.jensen_shannon(early, late))
        sizes = len(early), len(late), len({*early, *late})
        yield column, *sizes, chi_square, distance, distance >= 0.1


@defines
def model_score_drift():
    scores_by_period = {
        period: [score("run-c", INPUTS[i]) for i in ids]
        for period, ids in APPLICANTS_BY_PERIOD.items()
    }
    early = np.array(scores_by_period["early"])
    late = np.array(scores_by_period["late"])
    distance = float(brute_force.scaled_distance(early, late))
    for period, scores in scores_by_period.items():
        yield period, 3, len(scores), fmean(scores), median(scores), fmean(
            s > 0.5 for s in scores
        ), distance


@defines
def calibrate_model_scores():
    labelled_ids = [
        i
        for i in APPLICANTS_BY_PERIOD["early"]
        if APPLICATIONS[i]["target"] is not None
    ]
    points = sorted(
        group_rows(
            labelled_ids, lambda applicant_id: score("run-c", INPUTS[applicant_id])
        ).items()
    )

    def compute_default_rate(start: int, end: int) -> float:
        return fmean(
            APPLICATIONS[i]["target"] for _, ids in points[start : end + 1] for i in ids
        )

    # Fit an isotonic regression using the max-min formula.
    fitted = [
        max(
            min(compute_default_rate(start, end) for end in range(index, len(points)))
            for start in range(index + 1)
        )
        for index in range(len(points))
    ]
    for applicant_id in APPLICANTS_BY_PERIOD["late"]:
        raw_score = score("run-c", INPUTS[applicant_id])
        yield applicant_id, 3, raw_score, float(
            np.interp(raw_score, [point[0] for point in points], fitted)
        )


@defines
def explain_scores():
    contributions_by_id = {
        applicant_id: dict.fromkeys(FEATURES, 0.0) for applicant_id in INPUTS
    }
    for nodes in group_rows(
        get_tree_nodes("run-c"), lambda node: node["tree_no"]
    ).values():
        tree = {node["node_no"]: node for node in nodes}
        paths = {}
        leaf_values_by_node = defaultdict(list)
        for applicant_id, features in INPUTS.items():
            path = paths[applicant_id] = [1]
            while (node := tree[path[-1]])["feature"] != "leaf":
                path.append(
                    2 * path[-1] + (features[node["feature"]] >= node["node_value"])
                )
            for node_no in path:
                leaf_values_by_node[node_no].append(node["node_value"])
        for applicant_id, path in paths.items():
            for parent, child in zip(path, path[1:]):
                delta = fmean(leaf_values_by_node[child]) - fmean(
                    leaf_values_by_node[parent]
                )
                contributions_by_id[applicant_id][tree[parent]["feature"]] += delta
    log_odds = {
        i: brute_force.tree_margin(get_tree_nodes("run-c"), INPUTS[i]) for i in INPUTS
    }
    for applicant_id, contributions in contributions_by_id.items():
        top_reason = (
            max(contributions, key=contributions.get)
            if max(contributions.values()) > 1e-9
            else None
        )
        yield applicant_id, 3, log_odds[applicant_id], fmean(
            log_odds.values()
        ), *contributions.values(), top_reason


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_implementation(results, name):
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    expected = sorted(REFERENCE_IMPLEMENTATIONS[name](), key=sort_key)
    assert len(results[name]) == len(expected) > 0
    for actual_row, expected_row in zip(sorted(results[name], key=sort_key), expected):
        approx_row = [
            pytest.approx(v, 1e-7, 1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row
