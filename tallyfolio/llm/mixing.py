"""Mix sources to target weights by systematic sampling (Madow, "On the theory of systematic sampling II", 1949)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    size,
    try_divide,
    when,
    xxhash64,
)

from tallyfolio.llm.documents import (
    document_key,
    stratum,
    text_or_empty,
    join_decisions,
    words,
)
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.scans import OrderedScan
from tallyfolio.storage.scratch import materialize

# Sum expected copy counts as decimals so that running totals don't depend on the scan's block boundaries.
_COPIES_TYPE = "decimal(18, 10)"
_OFFSET_STEPS = 10**9


def cyclic_weights(docs_df: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources_df = docs_df.select(stratum()).distinct().select("stratum.source")
    sources_df = sources_df.withColumns(
        {"all": lit(0), "unnamed": col("source").isNull()}
    )
    ranked_df = (
        OrderedScan.of(sources_df, ["all"], ["unnamed", "source"])
        .running_totals(rank=lit(1))
        .rows
    )
    weight = lit([float(value) for value in cycle])[
        ((col("rank") - 1) % len(cycle)).cast("int")
    ]
    return ranked_df.select("source", weight.alias("weight"))


def plan_mix(
    docs_df: DataFrame,
    weights_df: DataFrame,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    A total of ``budget`` times the corpus word count is allocated to sources in proportion to ``weights_df``
    (``source``, ``weight``). Each source is capped at ``max_epochs`` times its own word count, and the excess is
    redistributed by weight. A row's expected copy count is its source's ``target`` divided by ``source_size``. These
    counts are accumulated per source from one random offset, and a row is sampled once for each integer the running
    total crosses. Rows are ordered by ``size`` with seeded tie-breaking, so a source's total ``taken`` words differ
    from its target by less than the size of its largest document.

    Returns one row per input row. Null or empty text has size 0, and a null source is treated like any other. Sources
    with no words or no positive weight get no copies; multiple weights for a source are summed. Rows with the same ID,
    source and text are sampled as one document, and each gets that document's copy count. Results are deterministic
    regardless of partitioning. Long texts are never split. Empty input gives no rows, and extra columns are ignored.
    """
    sampled_df = _sample_copy_counts(docs_df, weights_df, budget, max_epochs, seed)
    return _replicate_rows(sampled_df, col("rows")).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "stratum.source",
        "copies",
    )


def mix_sources(
    docs_df: DataFrame,
    weights_df: DataFrame,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs_df`` unchanged, each repeated by the copy count that ``plan_mix`` assigns it."""
    sampled_df = (
        _sample_copy_counts(docs_df, weights_df, budget, max_epochs, seed)
        .filter(col("copies") > 0)
        .select("key", "copies")
    )
    return _replicate_rows(
        join_decisions(docs_df, document_key(stratum()), sampled_df, "inner"),
        col("copies"),
    ).select("row.*")


def _sample_copy_counts(
    docs_df: DataFrame,
    weights_df: DataFrame,
    budget: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    if budget < 0 or max_epochs < 0:
        raise ValueError("Neither the budget nor the number of epochs can be negative.")
    sizes_df = docs_df.select(
        stratum(),
        document_key(stratum()),
        size(words(text_or_empty())).cast("long").alias("size"),
    )
    units_df = sizes_df.groupBy("stratum", "key", "size").agg(count("*").alias("rows"))
    units_df = materialize(
        units_df.withColumn("words", col("rows") * col("size")), "sizes"
    )
    units_df = lookup_join(
        units_df,
        _compute_source_targets(units_df, weights_df, budget, max_epochs),
        ["stratum"],
        "inner",
    ).withColumns(
        {
            "expected": coalesce(try_divide("target", "source_size"), lit(0.0)).cast(
                _COPIES_TYPE
            ),
            "draw": xxhash64(lit(seed), "key"),
        }
    )
    scan = OrderedScan.of(
        units_df, ["stratum"], ["words", "draw", "key"]
    ).running_totals(reached=col("expected"))
    offset = (
        pmod(xxhash64(lit(seed), "stratum"), lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    ).cast(_COPIES_TYPE)
    cumulative = col("reached") + offset
    return scan.rows.withColumn(
        "copies", (floor(cumulative) - floor(cumulative - col("expected"))).cast("long")
    )


def _compute_source_targets(
    units_df: DataFrame, weights_df: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Raises the words per unit of weight until no more sources hit their cap. Only aggregates are sent to the driver.
    """
    weight = col("weight").cast("double")
    cap = col("source_size") * float(max_epochs)
    valid_weights_df = (
        weights_df.filter((weight > 0) & (weight < float("inf")))
        .groupBy(stratum())
        .agg(F.sum(weight).alias("weight"))
    )
    sources_df = (
        units_df.groupBy("stratum")
        .agg(F.sum("words").alias("source_size"))
        .join(valid_weights_df, "stratum", "left")
    )
    sources_df = materialize(sources_df.fillna({"weight": 0.0}), "sources")
    rate = 0.0
    while True:
        is_capped = (weight > 0) & (weight * rate >= cap)
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (budget * total_words - capped_words) / uncapped_weight)
            <= rate
        ):
            return sources_df.select(
                "stratum", "source_size", least(weight * rate, cap).alias("target")
            )
        rate = next_rate


def _replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    return df.withColumn("copy", explode(sequence(lit(1), num_copies)))
