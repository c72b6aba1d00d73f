"""Greedy maximum-coverage selection of the caches that serve the most slow requests."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, count, desc, inline, when

from residua.functions.values import typed_literal
from residua.operators.consolidation import materialize_field_sets
from residua.operators.demand import is_hot_model
from residua.operators.joins import lacking
from residua.operators.requests import MODEL_COLUMNS
from residua.operators.set_joins import find_subset_pairs
from residua.policy import DEFAULT_POLICY, CachePolicy
from residua.scratch import materialize

# Number of candidates compared per pass. Each pass collects at most 2**SHORTLIST rows to the driver.
SHORTLIST = 16


class _Candidate(NamedTuple):
    set_id: int
    data_source: str
    fields: list[str]
    gain: int
    n_models: int = 0

    def preference(self) -> tuple:
        return -self.gain, self.data_source, self.fields


def _top_candidates(coverage: DataFrame, candidates: DataFrame) -> list[_Candidate]:
    """Return the top ``SHORTLIST`` candidates by gain, plus the next best if there is one."""
    gains = (
        coverage.groupBy("set_id")
        .agg(F.sum("n_slow").alias("gain"))
        .filter(col("gain") > 0)
    )
    ranked_df = (
        gains.join(candidates, "set_id")
        .select("set_id", *MODEL_COLUMNS, "gain")
        .orderBy(desc("gain"), *MODEL_COLUMNS)
    )
    return [_Candidate(*row) for row in ranked_df.take(SHORTLIST + 1)]


def _aggregate_by_coverage_mask(
    coverage: DataFrame, shortlist: list[_Candidate]
) -> list[Row]:
    """Aggregate models by ``mask``, a bitmask of the shortlisted candidates that cover them."""
    candidate_bit = coalesce(
        *(
            when(col("set_id") == candidate.set_id, 1 << index)
            for index, candidate in enumerate(shortlist)
        )
    )
    masks = (
        coverage.filter(candidate_bit.isNotNull())
        .groupBy("model_id", "n_slow")
        .agg(bit_or(candidate_bit).alias("mask"))
    )
    return (
        masks.groupBy("mask")
        .agg(F.sum("n_slow").alias("n_slow"), count("*").alias("n_models"))
        .collect()
    )


def _select_from_shortlist(
    coverage: DataFrame, top_candidates: list[_Candidate]
) -> list[_Candidate]:
    """Select greedily from the shortlist until a candidate outside it could rank higher.

    Marginal gains never increase, so the next best candidate's current gain is an upper bound for the rest.
    """
    shortlist = dict(enumerate(top_candidates[:SHORTLIST]))
    next_best = top_candidates[SHORTLIST:]
    mask_totals = _aggregate_by_coverage_mask(coverage, top_candidates[:SHORTLIST])
    selected = []
    while shortlist:
        for index, candidate in shortlist.items():
            covered = [row for row in mask_totals if row.mask >> index & 1]
            shortlist[index] = candidate._replace(
                gain=sum(row.n_slow for row in covered),
                n_models=sum(row.n_models for row in covered),
            )
        index = min(shortlist, key=lambda i: shortlist[i].preference())
        best = shortlist.pop(index)
        if best.gain == 0 or any(
            other.preference() < best.preference() for other in next_best
        ):
            break
        selected.append(best)
        mask_totals = [row for row in mask_totals if not row.mask >> index & 1]
    return selected


def greedy_cache_selection(
    uncached_models: DataFrame,
    policy: CachePolicy = DEFAULT_POLICY,
    max_caches: int = 20,
) -> DataFrame:
    """Greedily select up to ``max_caches`` hot models, maximising newly covered slow requests at each step.

    A selected model covers every uncached model with the same data source and a subset of its fields.
    """
    models = materialize_field_sets(
        uncached_models.select(*MODEL_COLUMNS, "n_requests", "n_slow")
    )
    candidates = models.filter(is_hot_model(policy))
    subset_pairs = find_subset_pairs(models, candidates).select(
        "large.set_id", "small.set_id", "small.n_slow"
    )
    coverage = materialize(subset_pairs.toDF("set_id", "model_id", "n_slow"))

    selected: list[_Candidate] = []
    uncovered_df = coverage
    while len(selected) < max_caches and (
        top_candidates := _top_candidates(uncovered_df, candidates)
    ):
        selected += _select_from_shortlist(uncovered_df, top_candidates)
        covered_df = coverage.filter(
            col("set_id").isin([candidate.set_id for candidate in selected])
        )
        uncovered_df = lacking(coverage, covered_df, ["model_id"])

    report = [
        {
            **candidate._asdict(),
            "pick_no": rank,
            "total_gain": sum(entry.gain for entry in selected[:rank]),
        }
        for rank, candidate in enumerate(selected[:max_caches], start=1)
    ]
    schema = "pick_no int, data_source string, fields array<string>, gain bigint, n_models bigint, total_gain bigint"
    return uncached_models.sparkSession.range(1).select(
        inline(typed_literal(report, f"array<struct<{schema}>>"))
    )
