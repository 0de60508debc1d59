"""Replay a run history through the publishing drift gate, where rejected runs do not update the baseline.

Each result depends on all earlier ones, but only through the current baseline. The history is therefore
range-partitioned, and the partitions are replayed speculatively in parallel, each from its likely starting baseline.
Chaining the results reveals which baselines were mispredicted, and only those partitions are replayed again.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from orderlake.history.metrics import DRIFT_THRESHOLD, RUN_METRICS
from orderlake.history.store import extract_comparable_metrics, read_source_history
from orderlake.operators.sizes import shuffle_partitions
from orderlake.sources.catalog import SourceLike
from orderlake.sources.scratch import stage

# Every pass resolves at least one partition, so this also limits the number of passes.
_MAX_SLICES = 128
_RUN_COLUMNS = ["run_id", *RUN_METRICS]
_FIRST_LOOKAHEAD = 16

# A run ID followed by its metrics. The baseline is None before the first run.
Run = tuple[str, float, float]
DriftGate = Callable[[pd.DataFrame, Run | None], np.ndarray]


def _make_drift_gate(threshold: float) -> DriftGate:
    """Build a function that flags which sorted runs are accepted. It is a closure so executors need not import it.

    After an accepted run, all runs are accepted until one drifts from its predecessor. These positions are found in one
    vectorized operation, so the loop iterates a few times per sequence of rejected runs rather than once per run.
    """

    def is_within_threshold(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        with np.errstate(all="ignore"):
            pct_diff = np.where(
                (a == 0) | (b == 0),
                100.0 * (a != b),
                np.abs((a - b) / ((a + b) / 2)) * 100,
            )
        return (pct_diff < threshold).all(axis=1)

    def compute_accepted_mask(
        runs_pdf: pd.DataFrame, baseline: Run | None
    ) -> np.ndarray:
        values = runs_pdf[RUN_METRICS].to_numpy()
        drift_indices = np.append(
            np.flatnonzero(~is_within_threshold(values[1:], values[:-1])) + 1,
            len(values),
        )
        accepted_mask = np.zeros(len(values), bool)
        baseline_values = baseline and np.array(baseline[1:])
        start, lookahead = 0, _FIRST_LOOKAHEAD
        while start < len(values):
            passing_offsets = (
                [0]
                if baseline_values is None
                else np.flatnonzero(
                    is_within_threshold(
                        values[start : start + lookahead], baseline_values
                    )
                )
            )
            if len(passing_offsets):
                end = drift_indices[
                    np.searchsorted(
                        drift_indices, start + passing_offsets[0], side="right"
                    )
                ]
                accepted_mask[start + passing_offsets[0] : end] = True
                start = end + 1
                lookahead = _FIRST_LOOKAHEAD
                baseline_values = values[end - 1]
            else:
                start = start + lookahead
                lookahead = 2 * lookahead
        return accepted_mask

    return compute_accepted_mask


def _evaluate_candidate_baselines(
    partitioned_df: DataFrame,
    drift_gate: DriftGate,
    candidates: dict[int, list[Run | None]],
) -> dict[tuple[int, Run | None], Run]:
    """Return the final baseline for each given partition and each of its candidate starting baselines."""

    def replay_candidates(pdf: pd.DataFrame) -> pd.DataFrame:
        partition_id = pdf["slice"].iloc[0]
        runs_pdf = pdf[_RUN_COLUMNS].sort_values("run_id")
        final_baselines = []
        for candidate_idx, baseline in enumerate(candidates[partition_id]):
            accepted_pdf = runs_pdf[drift_gate(runs_pdf, baseline)]
            final_baselines.append(
                (
                    partition_id,
                    candidate_idx,
                    *(accepted_pdf.iloc[-1] if len(accepted_pdf) else baseline),
                )
            )
        return pd.DataFrame(final_baselines)

    schema = "slice int, trial int, run_id string, items double, value double"
    results_df = (
        partitioned_df.where(col("slice").isin(*candidates))
        .groupBy("slice")
        .applyInPandas(replay_candidates, schema)
    )
    return {
        (partition_id, candidates[partition_id][candidate_idx]): tuple(final_baseline)
        for partition_id, candidate_idx, *final_baseline in results_df.collect()
    }


def _resolve_starting_baselines(
    partitioned_df: DataFrame, drift_gate: DriftGate, num_partitions: int
) -> dict[int, Run | None]:
    """Return the starting baseline of each partition.

    A partition whose incoming baseline has not been evaluated is unresolved, and chaining continues as if it started a
    new history. A baseline that is unchanged across a whole partition may persist further, so later partitions evaluate
    it too. This usually converges in two or three passes, since two replays agree from the first run that both accept.
    """
    final_baselines: dict[tuple[int, Run | None], Run] = {}
    pending: dict[int, list[Run | None]] = {
        partition_id: [None] for partition_id in range(num_partitions)
    }
    starting_baselines: dict[int, Run | None] = {}
    while pending:
        final_baselines |= _evaluate_candidate_baselines(
            partitioned_df, drift_gate, pending
        )
        pending = {}
        baseline = None
        unchanged_baseline = None
        for partition_id in sorted(
            {partition_id for partition_id, _ in final_baselines}
        ):
            starting_baselines[partition_id] = baseline
            candidates = {baseline, unchanged_baseline} if pending else {baseline}
            if unevaluated := [
                candidate
                for candidate in candidates
                if (partition_id, candidate) not in final_baselines
            ]:
                pending[partition_id] = unevaluated
            next_baseline = final_baselines.get(
                (partition_id, baseline), final_baselines[partition_id, None]
            )
            if not pending:
                unchanged_baseline = baseline if next_baseline == baseline else None
            baseline = next_baseline
    return starting_baselines


def replay_drift_checks(
    history_df: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """For each run with both metrics, return its baseline (the previous accepted run) and whether it is accepted."""
    num_partitions = min(shuffle_partitions(history_df.sparkSession), _MAX_SLICES)
    repartitioned_history_df = history_df.repartitionByRange(num_partitions, "run_id")
    partitioned_df = stage(
        extract_comparable_metrics(repartitioned_history_df)
        .dropna()
        .select(spark_partition_id().alias("slice"), *_RUN_COLUMNS)
    )
    drift_gate = _make_drift_gate(threshold)
    starting_baselines = _resolve_starting_baselines(
        partitioned_df, drift_gate, num_partitions
    )

    def replay_partition(pdf: pd.DataFrame) -> pd.DataFrame:
        runs_pdf = pdf.sort_values("run_id")
        baseline = starting_baselines[pdf["slice"].iloc[0]]
        accepted_mask = drift_gate(runs_pdf, baseline)
        baseline_ids = np.array(
            [baseline and baseline[0], *runs_pdf["run_id"][accepted_mask]], object
        )
        result_columns = {
            "baseline_run_id": baseline_ids[np.cumsum(accepted_mask) - accepted_mask],
            "accepted": accepted_mask,
        }
        return runs_pdf[["run_id"]].assign(**result_columns)

    schema = "run_id string, baseline_run_id string, accepted boolean"
    return partitioned_df.groupBy("slice").applyInPandas(replay_partition, schema)


def drift_gate_replay(
    spark: SparkSession, source: SourceLike, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Backtest a drift threshold before enforcing it by showing which recorded runs it would have rejected."""
    return replay_drift_checks(read_source_history(spark, source), threshold)
