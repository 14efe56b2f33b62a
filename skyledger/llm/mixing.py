"""Temperature mixing of sources, in built-in functions alone.

A source's weight is its share of the tokens raised to an exponent and normalised. An exponent of 1 keeps the natural
mix and 0 weighs all sources alike. Each source then fills its part of the token budget: its documents are dealt into
blocks, every epoch reads the blocks in a new order, and reading stops at the quota. No document comes up a second time
before all others of its source have come up once.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.ordering import with_exclusive_prefix_sums
from skyledger.llm.tables import (
    KEY_COLUMNS,
    broadcast_if_small,
    with_row_key,
    explode_copies,
    staged,
    unwrap_rows,
    deduplicate_by_key,
)
from skyledger.llm.text import split_into_words

_BISECTION_STEPS = 50
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """What a mixture aims at.

    The exponent is the largest at which the weights' entropy reaches ``min_entropy`` of that of equal weights. If some
    source would then be read more than ``max_epochs`` times, the exponent is raised until none is. The ``budget``
    is in tokens, and by default as many as the corpus has.
    """

    min_entropy: float = 0.98
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 16_384
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 <= self.min_entropy <= 1
            or self.block_tokens < 1
            or (self.budget or 0) < 0
        ):
            raise ValueError(
                "min_entropy must be from 0 to 1, block_tokens positive and the budget not negative"
            )


@dataclass(frozen=True)
class SamplingTemperature:
    """A source of n tokens has the weight ``n ** exponent / normaliser`` in a mixture of ``budget`` tokens."""

    exponent: float
    normaliser: float
    budget: int


def _bisect_nearest_feasible(
    wanted: float, safe: float, holds: Callable[[float], bool]
) -> float:
    """Bisect for the value nearest to ``wanted`` at which a monotone condition holds, as it does at ``safe``."""
    if holds(wanted):
        return wanted
    for _ in range(_BISECTION_STEPS):
        middle = (wanted + safe) / 2
        wanted, safe = (wanted, middle) if holds(middle) else (middle, safe)
    return safe


def choose_temperature(
    sources_by_size: Mapping[int, int], mixture: MixtureConfig
) -> SamplingTemperature:
    """The temperature for a corpus, given as the number of its sources that have each token count."""
    if not sources_by_size:
        return SamplingTemperature(1.0, 1.0, 0)
    corpus = sum(size * sources for size, sources in sources_by_size.items())
    budget = corpus if mixture.budget is None else mixture.budget
    if budget > mixture.max_epochs * corpus:
        raise ValueError(
            f"{mixture.max_epochs} epochs of {corpus} tokens cannot fill a budget of {budget}"
        )

    def normaliser(exponent: float) -> float:
        return math.fsum(
            sources * size**exponent for size, sources in sources_by_size.items()
        )

    def even_enough(exponent: float) -> bool:
        total = normaliser(exponent)
        weights = (
            (size**exponent / total, sources)
            for size, sources in sources_by_size.items()
        )
        entropy = -math.fsum(
            sources * weight * math.log(weight) for weight, sources in weights
        )
        return (
            entropy
            >= mixture.min_entropy * math.log(sum(sources_by_size.values()))
            - _TOLERANCE
        )

    def repeats_little_enough(exponent: float) -> bool:
        epochs_of_smallest = (
            budget * min(sources_by_size) ** (exponent - 1) / normaliser(exponent)
        )
        return epochs_of_smallest <= mixture.max_epochs + _TOLERANCE

    exponent = _bisect_nearest_feasible(
        _bisect_nearest_feasible(1.0, 0.0, even_enough), 1.0, repeats_little_enough
    )
    return SamplingTemperature(exponent, normaliser(exponent), budget)


def _count_document_copies(rows: DataFrame) -> DataFrame:
    # In a struct, a null source joins like any other.
    origin = F.struct("row.source").alias("origin")
    sized = rows.select(
        *KEY_COLUMNS,
        "row.doc_id",
        origin,
        (F.size(split_into_words("row.text")).cast("long") + 1).alias("n_tokens"),
    )
    return staged(sized.groupBy(sized.columns).agg(F.count("*").alias("copies")))


def _compute_source_quotas(census: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Each source's tokens, weight and quota, and where it starts in the corpus and in the draws, ordered by source."""
    sizes = census.groupBy("origin").agg(
        F.sum(F.col("n_tokens") * F.col("copies")).alias("source_tokens")
    )
    # Distinct sizes number at most the root of twice the corpus's tokens, however many sources there are.
    temperature = choose_temperature(
        dict(sizes.groupBy("source_tokens").count().collect()), mixture
    )
    weight = F.pow("source_tokens", temperature.exponent) / temperature.normaliser
    planned = sizes.withColumns(
        {
            "exponent": F.lit(temperature.exponent),
            "weight": weight,
            "quota": F.round(weight * temperature.budget).cast("long"),
        }
    ).withColumn("epochs", F.expr("(quota + source_tokens - 1) div source_tokens"))
    tokens = F.col("source_tokens")
    return staged(
        with_exclusive_prefix_sums(
            planned,
            ["origin"],
            source_start=tokens,
            draws_start=tokens * F.col("epochs"),
        )
    )


def _generate_draws(census: DataFrame, mixture: MixtureConfig) -> DataFrame:
    def shuffled(*columns: str) -> Column:
        return F.xxhash64(F.lit(mixture.seed), *columns)

    quotas = broadcast_if_small(_compute_source_quotas(census, mixture))
    copies = explode_copies(census).withColumn("lot", shuffled(*KEY_COLUMNS, "copy"))
    dealt = staged(
        with_exclusive_prefix_sums(
            copies, ["origin", "lot", *KEY_COLUMNS, "copy"], offset=F.col("n_tokens")
        )
        .join(quotas.select("origin", "source_start"), "origin")
        .withColumn(
            "block", F.expr(f"(offset - source_start) div {mixture.block_tokens}")
        )
        .drop("lot", "copy", "source_start")
    )
    readings = (
        dealt.groupBy("origin", "block")
        .agg(
            F.sum("n_tokens").alias("block_tokens"),
            F.min("offset").alias("block_start"),
        )
        .join(quotas.filter(F.col("epochs") > 0), "origin")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
        .withColumn("turn", shuffled("origin", "epoch", "block"))
    )
    budgeted = (
        with_exclusive_prefix_sums(
            readings, ["origin", "epoch", "turn", "block"], read=F.col("block_tokens")
        )
        .withColumn("spent", F.col("read") - F.col("draws_start"))
        .filter(F.col("spent") < F.col("quota"))
    )
    spent = F.col("spent") + F.col("offset") - F.col("block_start")
    drawn = (
        dealt.join(budgeted, ["origin", "block"])
        .filter(2 * spent + F.col("n_tokens") <= 2 * F.col("quota"))
        .withColumn("progress", F.col("spent") / F.col("quota"))
        .select(
            *KEY_COLUMNS,
            "doc_id",
            "origin.source",
            "n_tokens",
            "epoch",
            "block",
            "progress",
            "offset",
        )
    )
    ordered = with_exclusive_prefix_sums(
        drawn, ["progress", "offset"], position=F.lit(1)
    ).drop("progress", "offset")
    targets = quotas.select("origin", "exponent", "weight", "quota")
    return (
        ordered.withColumn("origin", F.struct("source"))
        .join(targets, "origin")
        .drop("origin")
    )


def build_mixing_schedule(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """One row per draw: ``doc_id``, ``source``, ``n_tokens``, ``epoch``, ``block`` and ``position`` in the mixture.

    The ``exponent`` and the source's ``weight`` and ``quota`` follow. Positions are gapless from 0 and interleave the
    sources' blocks, so every long stretch has the target weights. A document's tokens are its words and an end. Each
    source comes within half a document of its quota.

    A null or empty text is one token, and null is a source of its own. Rows with null or equal ids, and each copy of a
    repeated row, are drawn as separate documents. The seed decides every order, whatever the partitioning. Other
    columns are ignored, and an empty table gives no rows.
    """
    return _generate_draws(
        _count_document_copies(with_row_key(docs.select("doc_id", "text", "source"))),
        mixture,
    ).drop(*KEY_COLUMNS)


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    position: str | None = "position",
) -> DataFrame:
    """The rows themselves, once for each draw as in ``mixing_schedule``, with all their columns.

    ``position`` names the column for the reading order, which replaces one of that name. None leaves it out.
    """
    rows = with_row_key(docs)
    census = _count_document_copies(rows)
    draws = staged(_generate_draws(census, mixture).select(*KEY_COLUMNS, "position"))
    mixed = deduplicate_by_key(rows, census).join(
        broadcast_if_small(draws), KEY_COLUMNS
    )
    return unwrap_rows(mixed, **({position: F.col("position")} if position else {}))
