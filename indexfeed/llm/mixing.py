"""Mix sources to target weights by entropy balancing.

Among all sampling rates that meet the token targets, those closest in KL divergence to sampling every document
once are exponentially tilted: ``rate = min(max_rate, exp(a[source] + b . features))``. The multipliers ``a`` and
``b`` minimise a convex dual, solved with Newton's method over token counts that Spark aggregates per cell, i.e.
per source and feature combination (see :mod:`indexfeed.llm.balancing`). The rates are then rounded to integer
copy counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexfeed.llm.balancing import solve_sampling_rates
from indexfeed.llm.frames import (
    left_join_lookup,
    with_running_total,
    unique_column_name,
    with_struct_fields,
)
from indexfeed.operators.joins import lookup_join
from indexfeed.storage import materialize, scratch_scope


@dataclass(frozen=True)
class ShareConstraint:
    """A constraint across all sources: documents matching ``condition`` must make up ``share`` of the tokens."""

    condition: Column
    share: float


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def compute_source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum ``size`` per ``source`` as ``source_size``. Null is treated as its own source."""
    return docs.groupBy("source").agg(
        F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("source_size")
    )


def build_share_constraints(
    docs: DataFrame, size: Column, category: Column, top_n: int
) -> list[ShareConstraint]:
    """Build constraints that preserve the token shares of the ``top_n`` largest categories, e.g. languages."""
    category_sizes = materialize(
        docs.groupBy(category.alias("kind"))
        .agg(F.sum(size).alias("tokens"))
        .filter("tokens > 0")
    )
    total_tokens = category_sizes.agg(F.sum("tokens")).first()[0]
    top_categories = (
        category_sizes.orderBy(F.desc("tokens"), "kind").limit(top_n).collect()
    )
    return [
        ShareConstraint(category.eqNullSafe(value), tokens / total_tokens)
        for value, tokens in top_categories
    ]


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` from ``weights`` round-robin, in code point order with nulls last."""
    with_sort_keys = sources.withColumns(
        {"is_null": F.col("source").isNull(), "one": F.lit(1)}
    )
    weight = F.lit([float(value) for value in weights])[
        (F.col("before") % len(weights)).cast("int")
    ]
    return with_running_total(with_sort_keys, ["is_null", "source"], "one").select(
        *sources.columns, weight.alias("weight")
    )


def compute_token_targets(
    sources: DataFrame, max_rate: float, budget: float = 1.0
) -> DataFrame:
    """Add each source's token ``target`` by allocating ``budget`` times the total tokens in proportion to ``weight``.

    Targets are capped at ``max_rate`` times the source size. The excess is redistributed to the other sources by
    weight until none exceeds its cap or all are capped. Sources with a null or negative weight get a target of 0.
    """
    sources = materialize(sources)
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_rate)
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * scale > cap
        total_tokens, num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = max(
            scale, (budget * total_tokens - (capped_tokens or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def compute_mixture(
    docs: DataFrame,
    size: Column,
    targets: DataFrame,
    max_rate: float,
    constraints: Sequence[ShareConstraint] = (),
    seed: int = 0,
    strict: bool = True,
) -> DataFrame:
    """Add each document's sampling ``rate`` and ``copies``, and its source's ``source_size`` and ``target``.

    ``size`` is a document's token count, and ``targets`` is the output of :func:`compute_token_targets`. Documents
    with the same source and features share a rate. Each gets ``floor(rate)`` copies, and one extra copy is assigned
    in hash order of ``seed``, ``doc_id`` and size until the token total is closest to what the rate implies. The
    rounding error per source is therefore at most half a document, results are deterministic, and no document gets
    more than ``ceil(max_rate)`` copies.

    Documents with a zero or null size, or whose source has no target, get no copies. Duplicate rows get the same
    number of copies, very long texts need no special handling, and empty input produces empty output.
    ``constraints`` that are infeasible given the targets and ``max_rate`` raise ``ValueError`` if ``strict`` is set,
    and are otherwise satisfied as closely as possible.
    """
    features = F.array(
        *(
            F.coalesce(constraint.condition, F.lit(False)).cast("int")
            for constraint in constraints
        )
    ).cast("array<int>")
    cell = F.struct(F.col("source"), features.alias("features"))
    tokens = F.coalesce(size.cast("long"), F.lit(0))
    with scratch_scope() as scope:
        draws = docs.select(cell.alias("cell"), "doc_id", tokens.alias("tokens"))
        draws = draws.groupBy(
            "cell", _sampling_hash(seed, F.col("tokens")).alias("draw")
        ).agg(F.sum("tokens").alias("tokens"))
        draws = materialize(
            with_running_total(materialize(draws), ["cell", "draw"], "tokens")
        )
        cells = draws.groupBy("cell").agg(
            F.sum("tokens").alias("tokens"), F.min("before").alias("first")
        )
        target_lookup = targets.select(
            F.struct("source").alias("key"), "source_size", "target"
        )
        source_key = F.struct(F.col("cell.source").alias("source"))
        cells = left_join_lookup(cells, source_key, target_lookup).fillna(
            0, ["source_size", "target"]
        )
        rates = solve_sampling_rates(
            cells, [constraint.share for constraint in constraints], max_rate, strict
        )

        rounded_up = _select_rounded_up_draws(
            draws, rates, across_cells=bool(constraints)
        )
        cutoffs = rounded_up.groupBy("cell").agg(F.max("draw").alias("last_draw"))
        plan_col = unique_column_name(docs, "plan")
        plan_struct = F.struct("source_size", "target", "rate", "last_draw").alias(
            plan_col
        )
        plans = scope.keep(
            rates.join(cutoffs, "cell", "left").select(
                F.col("cell").alias("key"), plan_struct
            )
        )

    tokens_col = unique_column_name(docs, "tokens")
    docs_with_plan = left_join_lookup(docs.withColumn(tokens_col, tokens), cell, plans)
    extra_copy = F.coalesce(
        _sampling_hash(seed, F.col(tokens_col)) <= F.col(plan_col)["last_draw"],
        F.lit(False),
    ).cast("int")
    copies = (
        F.when(F.col(tokens_col) > 0, F.floor(F.col(plan_col)["rate"]) + extra_copy)
        .otherwise(0)
        .cast("int")
    )
    output_struct = F.col(plan_col).withField("copies", copies)
    return with_struct_fields(
        docs_with_plan, output_struct, ["source_size", "target", "rate", "copies"]
    ).drop(tokens_col, plan_col)


def resample(
    docs: DataFrame,
    size: Column,
    targets: DataFrame,
    max_rate: float,
    constraints: Sequence[ShareConstraint] = (),
) -> DataFrame:
    """Repeat each row by its copy count from :func:`compute_mixture`, preserving the input columns."""
    row_col = unique_column_name(docs, "row")
    mixture = compute_mixture(
        docs.withColumn(row_col, F.struct("*")), size, targets, max_rate, constraints
    )
    return mixture.select(
        row_col, F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select(f"{row_col}.*")


def _sampling_hash(seed: int, tokens: Column) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", tokens)


def _select_rounded_up_draws(
    draws: DataFrame, rates: DataFrame, across_cells: bool
) -> DataFrame:
    """Select the draws that get an extra copy to cover the ``extra`` tokens implied by their source's fractional rates.

    A source's cells are interleaved by progress towards their own quotas, so rounding errors do not accumulate.
    """
    source_key = F.struct(F.col("cell.source").alias("source")).alias("of")
    quotas = rates.select(
        "cell",
        source_key,
        "first",
        (F.col("rate") % 1 * F.col("tokens")).alias("extra"),
    )
    candidates = lookup_join(draws, quotas.filter("extra > 0"), ["cell"])
    token_midpoint = F.col("before") - F.col("first") + F.col("tokens") / 2
    if across_cells:
        interleaved = materialize(
            candidates.select(
                "of",
                (token_midpoint / F.col("extra")).alias("turn"),
                "cell",
                "draw",
                "tokens",
            )
        )
        interleaved = materialize(
            with_running_total(interleaved, ["of", "turn", "cell", "draw"], "tokens")
        )
        source_offsets = interleaved.groupBy("of").agg(F.min("before").alias("first"))
        candidates = lookup_join(
            interleaved,
            source_offsets.join(
                quotas.groupBy("of").agg(F.sum("extra").alias("extra")), "of"
            ),
            ["of"],
        )
    return candidates.filter(token_midpoint < F.round("extra", 3))
