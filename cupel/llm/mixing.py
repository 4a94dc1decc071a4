"""Resample sources to target weights, with a cap on the number of epochs per source.

`plan_mix` allocates a budget across sources by capped water-filling and converts each target into a
sampling rule: every document is included once per whole epoch, and once more if its seeded hash is
at most the source's cutoff. `with_copy_counts` and `mix` apply the rule row by row, so texts are
neither sorted nor grouped, and the sample is deterministic regardless of input partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import ColumnOrName, as_column, holds, or_else
from cupel.llm.columns import unique_column_name, word_count
from cupel.llm.skew import skew_aware_lookup, running_sum_in_hash_order
from cupel.operators.ranking import with_row_number
from cupel.scratch import stage
from cupel.sources.literals import create_literal_df


@dataclass(frozen=True)
class MixPlan:
    """Per-source sampling rules that determine how many copies of each document to include."""

    # One row per `source`: `documents`, `source_size`, `target`, `whole_epochs` and `cutoff`.
    sources: DataFrame
    seed: int
    id_column: str
    source_column: str


def _draw(id_column: str, seed: int) -> Column:
    return F.xxhash64(F.lit("mix"), F.lit(seed), id_column)


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""
    sources = documents.select(F.col(source_column).alias("source")).distinct()
    numbered = with_row_number(sources, [F.asc_nulls_last("source")], "number")
    cycle_index = ((F.col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", F.lit(list(map(float, cycle)))[cycle_index].alias("weight")
    )


def solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Return the size per unit of `weight` that exhausts the budget, subject to each source's `cap`.

    Each iteration clamps the sources that have reached their cap and redistributes the remaining
    budget, until no new source is capped. Only three scalars per iteration are sent to the driver.
    """
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * level >= F.col("cap")
        n_capped, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            or_else(F.sum(F.when(is_capped, F.col("cap"))), 0.0),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return level
        level = max(level, (budget - capped_size) / uncapped_weight)
        prev_n_capped = n_capped


def _compute_sampling_cutoffs(
    document_sizes: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the inclusive hash cutoff that best approximates each source's fractional epoch."""
    remainder = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    remainder_lookup = targets.select("source", "documents", remainder).toDF(
        "key", "load", "value"
    )
    cumulative_df = running_sum_in_hash_order(
        document_sizes, "source", ["draw"], F.col("size"), "before"
    )
    cumulative_df = skew_aware_lookup(
        cumulative_df, "source", remainder_lookup, "remainder", spread_by="draw"
    )
    sampled_df = cumulative_df.filter(
        F.col("before") + F.col("size") / 2 < F.col("remainder")
    )
    return sampled_df.groupBy(F.col("source").alias("cut_source")).agg(
        F.max("draw").alias("cutoff")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    *,
    size: ColumnOrName | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> MixPlan:
    """Allocate a budget of `budget_share` times the corpus size across sources by weight.

    `weights` is a mapping or a DataFrame with `source` and `weight` columns. `size` defaults to the
    word count of `text`; null and negative sizes count as 0. Each target is capped at `max_epochs`
    times its source's size, and the excess is redistributed by weight. If all sources are capped,
    the mix stays under budget. Each source's sampled size is within half a document of its target.

    Null is treated as a regular source. Sources with zero size or no positive weight get no budget.
    Rows of a source with the same id, or with null ids, are sampled together as one document.
    Documents are never split or truncated. Other columns are ignored, and empty input produces an
    empty plan.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("the budget and the number of epochs cannot be negative")
    if isinstance(weights, Mapping):
        schema = "source string, weight double"
        weights = create_literal_df(documents.sparkSession, weights.items(), schema)
    weights = (
        weights.filter((F.col("weight") > 0) & (F.col("weight") < float("inf")))
        .groupBy(F.col("source").alias("weighed_source"))
        .agg(F.max("weight").alias("weight"))
    )

    size = F.greatest(word_count("text") if size is None else as_column(size), F.lit(0))
    document_sizes = stage(
        documents.select(source_column, _draw(id_column, seed), size.cast("long"))
        .toDF("source", "draw", "size")
        .groupBy("source", "draw")
        .agg(F.sum("size").alias("size"), F.count("*").alias("documents"))
    )
    sources = stage(
        document_sizes.groupBy("source")
        .agg(F.sum("documents").alias("documents"), F.sum("size").alias("source_size"))
        .join(weights, F.col("source").eqNullSafe(F.col("weighed_source")), "left")
        .withColumn("weight", or_else("weight", 0.0))
        .withColumn("cap", F.col("source_size") * float(max_epochs))
    )

    corpus_size = sources.agg(F.sum("source_size")).first()[0] or 0
    target = F.least(
        "cap",
        F.col("weight") * solve_water_filling(sources, budget_share * corpus_size),
    )
    targets = sources.select(
        "source",
        "documents",
        "source_size",
        target.alias("target"),
        or_else(F.floor(F.try_divide(target, "source_size")), 0).alias("whole_epochs"),
    )
    cutoffs = _compute_sampling_cutoffs(document_sizes, targets)
    rules = targets.join(
        cutoffs, F.col("source").eqNullSafe(F.col("cut_source")), "left"
    )
    return MixPlan(stage(rules.drop("cut_source")), seed, id_column, source_column)


def _join_sampling_rule(
    documents: DataFrame, plan: MixPlan, rule_column: str
) -> tuple[DataFrame, Column]:
    """Join each source's rule as `rule_column`; return the result and a copy count expression."""
    rule_struct = F.struct("source_size", "target", "whole_epochs", "cutoff")
    rules = plan.sources.select("source", "documents", rule_struct).toDF(
        "key", "load", "value"
    )
    is_sampled = holds(_draw(plan.id_column, plan.seed) <= F.col(rule_column)["cutoff"])
    n_copies = or_else(F.col(rule_column)["whole_epochs"], 0).cast(
        "int"
    ) + is_sampled.cast("int")
    return (
        skew_aware_lookup(
            documents, plan.source_column, rules, rule_column, spread_by=plan.id_column
        ),
        n_copies,
    )


def with_copy_counts(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Add the source's `source_size` and `target`, and the planned number of `copies`, to each row."""
    rule_column = unique_column_name(documents, "rule")
    joined_df, n_copies = _join_sampling_rule(documents, plan, rule_column)
    source_stats = {
        name: F.col(rule_column)[name] for name in ("source_size", "target")
    }
    return joined_df.withColumns({**source_stats, "copies": n_copies}).drop(rule_column)


def mix(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Replicate each row, unchanged, by its planned copy count. Sources not in the plan are dropped."""
    rule_column = unique_column_name(documents, "rule")
    copy_column = unique_column_name(documents, "copy")
    joined_df, n_copies = _join_sampling_rule(documents, plan, rule_column)
    return joined_df.withColumn(
        copy_column, F.explode(F.array_repeat(F.lit(0), n_copies))
    ).drop(rule_column, copy_column)
